"""A declaratively defined file source for a vendor's dated price bar exports.

Use it as a template for new file sources: define a contract, a staging view and a mart.
"""

from dataclasses import replace

from marketlake.models import columns
from marketlake.models.catalog import CATALOG, mart, build_staging_model
from marketlake.models.graph import Catalog
from marketlake.models.staging import FieldType, Field, StagingView, fields
from marketlake.quality.checks import grain, not_null
from marketlake.sources.files import META_FIELD, OHLCV_CONTRACT

_IDENTITY_FIELDS = ("asset_slug", "file_date")

BARS = StagingView(
    "vendor",
    "bars",
    ("source_record_id", "source", "entity"),
    (
        *(
            Field(name, FieldType.TEXT, (META_FIELD, "identity", name))
            for name in _IDENTITY_FIELDS
        ),
        *fields(FieldType.TIME, observed_at="timestamp"),
        *fields(FieldType.AMOUNT, "close"),
    ),
)

BARS_MART = mart(
    "mart_vendor_bars",
    "The vendor's close per asset, export date and bar; exports of different dates stay side by side.",
    BARS.name,
    columns.FILE_OHLCV
    | {
        "source": "The source that the record landed under.",
        "entity": "The entity that it landed as.",
        "file_date": "The eight digits of the export's date, from the file name.",
    },
    *grain("source_record_id"),
    *not_null(*_IDENTITY_FIELDS, "observed_at"),
)

EXPORTS = replace(
    OHLCV_CONTRACT,
    name="exports",
    source=BARS.source,
    entity=BARS.entity,
    identity_fields=_IDENTITY_FIELDS,
    name_pattern=r"crypto-ohlcv-(?P<asset_slug>[a-z0-9_-]+)-(?P<file_date>[0-9]{8})\.csv",
    key_fields=(*_IDENTITY_FIELDS, "timestamp"),
    selector=BARS_MART.name,
)

VENDOR_CATALOG = Catalog([*CATALOG.values(), build_staging_model(BARS), BARS_MART])
