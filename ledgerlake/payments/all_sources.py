"""Merge the gateway feed and branch uploads into one deduplicated payments table.

Re-uploading a file retracts all records from its earlier versions. The affected payments are then
recomputed from the deduplicated gateway records and the remaining branch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.operators.bloom import split_by_scope
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.payments.cleaning import PAYMENT_KEY, PENDING, check_payments
from ledgerlake.payments.uploads import OK, parse_lines
from ledgerlake.sources.storage import WorkFolder, scratch_space
from ledgerlake.sources.uploads import FILE_KEY, get_latest_uploads, with_lineage


def winners(gateway_df: DataFrame, branch_df: DataFrame) -> DataFrame:
    """Keep one record per payment, preferring a final status, then the gateway, then the latest."""
    reports_df = gateway_df.unionByName(
        branch_df.drop(*FILE_KEY), allowMissingColumns=True
    )
    latest_first = map(desc, ("landed_at", "upload_id", "source_file", "line_number"))
    precedence = [col("status") == PENDING, col("upload_id").isNotNull(), *latest_first]
    return deduplicate(reports_df, PAYMENT_KEY, precedence)


def refresh(lake: Lakehouse) -> DataFrame:
    """Apply new uploads and changed gateway days to the combined payments table and return it.

    Uploads are marked as loaded in the last step, so the next run retries an interrupted refresh.
    """
    gateway_table = lake.open_for_update(tables.PAYMENTS_SILVER)
    target_table = lake.open_for_update(tables.ALL_PAYMENTS)
    loaded_uploads = lake.table(tables.LOADED_PAYMENT_UPLOADS)
    with scratch_space(lake.spark) as scratch:
        new_uploads = get_latest_uploads(
            lake.read(tables.PAYMENT_UPLOADS_BRONZE)
        ).select(*FILE_KEY, "upload_id")
        if loaded_uploads.exists():
            new_uploads = new_uploads.join(
                loaded_uploads.read(), "upload_id", "left_anti"
            )
        new_uploads = scratch.keep(new_uploads)
        affected_keys = _replace_files(lake, new_uploads, scratch)
        branch_df = lake.read(tables.BRANCH_REPORTS)
        with target_table.catching_up(gateway_table.versions()) as changed_days:
            if changed_days is None:
                candidates_df, gateway_only_df = split_by_scope(
                    gateway_table.read(), branch_df.select(*PAYMENT_KEY)
                )
                gateway_only_df = gateway_only_df.withColumn(
                    "upload_id", lit(None).cast("long")
                )
                target_table.overwrite(
                    target_table.placed(
                        winners(candidates_df, branch_df), in_place=gateway_only_df
                    )
                )
            else:
                affected_keys = affected_keys.union(
                    gateway_table.read_days(changed_days).select(*PAYMENT_KEY)
                )
                affected_keys = scratch.keep(affected_keys.distinct())
                affected_branch_df = branch_df.join(
                    affected_keys, list(PAYMENT_KEY), "left_semi"
                )
                target_table.replace_matching(
                    affected_keys,
                    winners(
                        gateway_table.read_matching(affected_keys), affected_branch_df
                    ),
                )
        loaded_uploads.append(new_uploads.select("upload_id"))
    return target_table.read()


def _replace_files(lake: Lakehouse, new: DataFrame, scratch: WorkFolder) -> DataFrame:
    """Replace each file's branch reports with those from its upload in ``new``.

    Quarantines invalid lines and returns the payment keys from all versions of those files.
    """
    file_keys = new.select(*FILE_KEY)
    versions_df = lake.open_for_update(tables.PAYMENT_UPLOADS_BRONZE).read_matching(
        file_keys
    )
    lines_df = scratch.keep(with_lineage(parse_lines(versions_df, keep_text=True)))
    is_ok = col("outcome") == OK
    valid_df, rejected_df = check_payments(
        lines_df.filter(is_ok), carried=[*FILE_KEY, "upload_id", "text"]
    )

    quarantine_cols = [*tables.BRANCH_REPORTS_QUARANTINE.key, "file_name", "text"]
    malformed_df = lines_df.filter(~is_ok).select(
        *quarantine_cols, col("outcome").alias("reason")
    )
    quarantine_table = lake.open_for_update(tables.BRANCH_REPORTS_QUARANTINE)
    quarantine_table.add_missing(
        malformed_df.union(rejected_df.select(*quarantine_cols, "reason"))
    )

    current_df = valid_df.drop("text").join(new, "upload_id", "left_semi")
    lake.open_for_update(tables.BRANCH_REPORTS).replace_matching(file_keys, current_df)
    return valid_df.select(*PAYMENT_KEY)
