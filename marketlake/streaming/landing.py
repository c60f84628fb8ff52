"""Streaming ingestion of records and files. Deduplication is handled by the raw store."""

from pyspark.sql import DataFrame

from marketlake.landing import writer
from marketlake.landing.batches import new_batch_ids
from marketlake.landing.envelopes import IS_WELL_FORMED
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.plans.lake import Lake
from marketlake.session import materialize
from marketlake.sources import files
from marketlake.storage import Table
from marketlake.streaming.job import StreamJob, append_idempotent


class RecordLanding(StreamJob):
    """Ingest extracted records into the raw store and write malformed ones to ``rejected``."""

    name = "record_landing"
    input_table = "extracted_records"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.rejected = Table(self.spark, f"{self.root}/rejected")

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        validated_df = writer.validate_records(batch_df, self.lake.registry)
        append_idempotent(
            self.rejected, writer.get_rejected_records(validated_df), batch_no
        )
        records_df = validated_df.filter(IS_WELL_FORMED).selectExpr(
            "* EXCEPT (batch_id)", f"coalesce(batch_id, {new_batch_ids()}) AS batch_id"
        )
        self.lake.raw.land(records_df, writer.ARRIVAL_ORDER)


class FileImports(StreamJob):
    """Import incoming files and write one audit row per file, accepted or rejected, to ``ledger``."""

    name = "file_imports"
    input_table = "csv_files"

    def __init__(self, lake: Lake, contracts=files.CONTRACTS):
        super().__init__(lake)
        files.register_rules(lake.registry, contracts)
        self.contracts = contracts
        self.ledger = Table(self.spark, f"{self.root}/ledger")

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        validated_df = files.validate_files(batch_df, self.contracts)
        with_ids_df = writer.assign_record_ids(
            files.extract_file_records(validated_df, self.contracts), self.lake.registry
        )
        records_df = with_ids_df.selectExpr(
            "*", f"{new_batch_ids('file_id')} AS batch_id"
        )
        records_df = materialize(records_df, "records")
        self.lake.raw.land(records_df, ("file_id", "row_number"))
        ledger_df = aggregate(
            union_all(
                [
                    validated_df.selectExpr("file_id", "contract_id", "verdict"),
                    records_df,
                ]
            ),
            ["file_id"],
            contract_id="max(contract_id)",
            accepted="any(verdict = 'ok')",
            row_count="count(row_number)",
            invalid_count="count_if(NOT is_valid)",
            first_observed_at="min(observed_at)",
            last_observed_at="max(observed_at)",
        )
        append_idempotent(self.ledger, ledger_df, batch_no)
