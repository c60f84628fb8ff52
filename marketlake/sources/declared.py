"""API sources defined in configuration instead of code.

A declaration is a mapping, such as one read from a JSON file::

    {"source": "venue", "entity": "quote", "shape": "object",
     "parameters": ["exchange_id", "symbol"], "id_fields": ["exchange_id", "symbol", "timestamp"]}

Optional settings are the ``path`` to the records, the provider's ``error_keys``, a ``time_field``
and, for the ``keyed_object`` shape, the ``key_field``.
"""

import re
from collections.abc import Mapping

from marketlake.errors import ConfigurationError
from marketlake.landing.envelopes import NAME_PATTERN
from marketlake.landing.rules import ANY_VALUE, PayloadSchema
from marketlake.sources.feeds import DocumentFeed, KeyedFeed, ListFeed, ObjectFeed

# Maps each response shape to its feed class and the default JSON path to its records.
FEED_SHAPES = {
    "list": (ListFeed, ()),
    "object": (ObjectFeed, ()),
    "data_object": (ObjectFeed, ("data",)),
    "keyed_object": (KeyedFeed, ()),
}

_LIST_FIELDS = ("parameters", "id_fields", "path", "error_keys")


def parse_feed_declaration(declaration: Mapping) -> DocumentFeed:
    """Validate a declaration and build its feed. Records are keyed by a hash of their id fields."""
    config = dict(declaration)
    names = [config.pop(key, None) for key in ("source", "entity")]
    shape = config.pop("shape", None)
    if not all(
        isinstance(name, str) and re.fullmatch(NAME_PATTERN, name) for name in names
    ):
        raise ConfigurationError(
            f"{names} are not legal names of a source and an entity"
        )
    if shape not in FEED_SHAPES:
        raise ConfigurationError(
            f"unknown shape {shape!r}; choose from {list(FEED_SHAPES)}"
        )
    for key in config.keys() & _LIST_FIELDS:
        if not isinstance(config[key], list | tuple) or not all(
            isinstance(name, str) and name for name in config[key]
        ):
            raise ConfigurationError(f"{key} must be a list of names")
        if key != "path" and len(set(config[key])) < len(config[key]):
            raise ConfigurationError(f"{key} repeats a field: {config[key]}")
        config[key] = tuple(config[key])
    if not config.get("id_fields") or not all(
        name.isidentifier() for name in config.get("parameters", ())
    ):
        raise ConfigurationError(
            "a feed needs id_fields, and its parameters must be plain column names"
        )
    feed_class, default_path = FEED_SHAPES[shape]
    try:
        return feed_class(*names, hash_id=True, **{"path": default_path} | config)
    except TypeError as error:
        raise ConfigurationError(
            f"the settings do not fit the shape {shape}: {error}"
        ) from error


def build_payload_schema(feed: DocumentFeed) -> PayloadSchema:
    """Build a schema that only requires the feed's id fields to be present. Null values are allowed."""
    return PayloadSchema(
        feed.source, feed.entity, dict.fromkeys(feed.id_fields, ANY_VALUE)
    )
