"""Mintmart: a Spark pipeline that builds tested marts from trading-card business events.

Broker messages and journal rows land in Bronze as JSON files, load into an append-only raw table,
and become three staging views (Silver) and three marts (Gold). See the README for package layout.
"""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
