"""Convert between storage paths and object keys: relative paths that may contain any character.

Characters that are special to file systems or Spark are percent-encoded in storage paths, as in
Spark's partition folders, so a key cannot refer to a hidden file or traverse outside its folder.
Segments that exceed the file name length limit are split across subfolders.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEEDS_ESCAPE = re.compile(r"""^[._]|[\x00-\x1f\x7f"#%'*:?\\\[\]^{}]""")
_EMPTY_SEGMENT = "%"

# File names are limited to 255 bytes, and a UTF-8 character takes up to four.
_NAME_BYTES, _PIECE_CHARS = 255, 60
_CONTINUATION_MARKER = "%+/+"


def escape_key(key: str) -> str:
    """Encode an object key as a storage path."""
    segments = (
        _NEEDS_ESCAPE.sub(lambda match: f"%{ord(match.group()):02X}", segment)
        or _EMPTY_SEGMENT
        for segment in key.split("/")
    )
    return "/".join(map(_split_long_segment, segments))


def unescape_key(path: str) -> str:
    """Decode a storage path into its object key."""
    segments = path.replace(_CONTINUATION_MARKER, "").split("/")
    return "/".join(
        "" if segment == _EMPTY_SEGMENT else unquote(segment) for segment in segments
    )


def relative_file_path(folder_uri: str) -> Column:
    """Return the path of each row's source file, relative to `folder_uri`."""
    prefix_pattern = rf"^[^:]+:/*\Q{folder_uri.partition(':')[2].lstrip('/')}\E/"
    return F.regexp_replace(
        _percent_decode(F.col("_metadata.file_path")), prefix_pattern, ""
    )


def file_object_key(folder_uri: str) -> Column:
    """Return the object key decoded from `relative_file_path`."""
    path = F.replace(relative_file_path(folder_uri), F.lit(_CONTINUATION_MARKER))
    return _percent_decode(
        F.regexp_replace(path, rf"(?<![^/]){_EMPTY_SEGMENT}(?![^/])", "")
    )


def _split_long_segment(name: str) -> str:
    if len(name.encode()) <= _NAME_BYTES:
        return name
    return _CONTINUATION_MARKER.join(
        name[i : i + _PIECE_CHARS] for i in range(0, len(name), _PIECE_CHARS)
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-escapes. Unlike `url_decode`, preserve '+' and any '%' outside an escape."""
    sanitized = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.url_decode(F.replace(sanitized, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
