"""Report the ingestion status of every file in a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quayside.functions.paths import matches_glob
from quayside.operators.admission import with_file_key
from quayside.operators.skew import join_skewed_lookup
from quayside.sinks.quarantine import quarantine_table
from quayside.sources.folder import LandingFolder
from quayside.sources.listing import list_files
from quayside.storage.claims import ClaimLedger
from quayside.storage.scratch import materialize


def get_landing_status(landing: LandingFolder, ledger: ClaimLedger) -> DataFrame:
    """Return each file's ``path``, ``file_key``, ``status`` and ``admitted_at`` without opening the file.

    Statuses, in order of precedence: ``unmatched`` by the glob, ``admitted``, ``claimed`` under
    another path or by an earlier run, ``empty``, ``damaged``, and ``pending`` until the next poll.
    """
    spark, options = landing.spark, landing.options
    files = with_file_key(
        materialize(list_files(spark, landing.folder)), options.file_identity
    )
    quarantined = quarantine_table(spark, options.quarantine_name).read()
    corrupt_files = quarantined.selectExpr(
        "path", "size_bytes", "uploaded_at AS modified_at", "true AS damaged"
    ).distinct()
    status = (
        when(~matches_glob("path", landing.glob), "unmatched")
        .when(col("held") & (col("file_path") == col("path")), "admitted")
        .when(col("held"), "claimed")
        .when(col("size_bytes") == 0, "empty")
        .when(col("damaged"), "damaged")
        .otherwise("pending")
    )
    return (
        join_skewed_lookup(files, ledger.claims(), ["file_key"], spread_by="path")
        .join(corrupt_files, ["path", "size_bytes", "modified_at"], "left")
        .withColumn("status", status)
        .selectExpr(
            "path",
            "file_key",
            "status",
            "IF(status = 'admitted', claimed_at, NULL) AS admitted_at",
        )
    )
