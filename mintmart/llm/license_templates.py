"""Default licence text and notice templates for licence scanning."""

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text or notice, labelled with its SPDX identifier if one exists."""

    license: str
    text: str


# Format strings for one-line notices, and the licence names substituted into them.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
)
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL": ["the GNU General Public License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Creative Commons licence variants and the full names of their terms.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def read_templates(template_dir: str | Path) -> list[LicenseTemplate]:
    """Read a template from each `<licence>.txt` file in a local directory on the driver."""
    files = sorted(Path(template_dir).glob("*.txt"))
    return [
        LicenseTemplate(file.stem, file.read_text(encoding="utf-8")) for file in files
    ]


def default_templates() -> list[LicenseTemplate]:
    """Return the texts and standard headers in `license_texts`, plus common one-line notices."""
    license_names = dict(_LICENSE_NAMES)
    for variant in _CC_VARIANTS:
        variant_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version, scope in _CC_VERSIONS.items():
            full_name = f"a Creative Commons {variant_name} {version} {scope} License"
            license_names[f"CC-{variant}-{version}"] = [
                f"CC {variant} {version}",
                full_name,
            ]

    template_dir = Path(__file__).parent / "license_texts"
    templates = read_templates(template_dir) + read_templates(template_dir / "full")
    for license_id, aliases in license_names.items():
        notices = [
            notice_format.format(name)
            for name in aliases
            for notice_format in _NOTICE_FORMATS
        ]
        notices.append(f"SPDX-License-Identifier: {license_id}")
        templates += [LicenseTemplate(license_id, notice) for notice in notices]
    return [*templates, LicenseTemplate("All-Rights-Reserved", "All rights reserved")]
