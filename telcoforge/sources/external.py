"""Reader of the external customer churn file (21 columns, one row per customer)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.sources.feeds import read_table

EXTERNAL_TABLE = "telco_churn"
NUMERIC_COLUMNS = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")
TEXT_COLUMNS = (
    "customerID", "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod", "Churn",
)
SERVICE_FLAGS = {
    "is_paperless_billing": "PaperlessBilling",
    "phone_service": "PhoneService",
    "multiple_lines": "MultipleLines",
    "online_security": "OnlineSecurity",
    "online_backup": "OnlineBackup",
    "device_protection": "DeviceProtection",
    "tech_support": "TechSupport",
    "streaming_tv": "StreamingTV",
    "streaming_movies": "StreamingMovies",
}


def read_external(spark: SparkSession, base_dir: str, table: str = EXTERNAL_TABLE) -> DataFrame:
    """The external file with ``TotalCharges`` parsed as a number (blank -> null)
    and its stored row order kept in ``_src_file`` / ``_src_row``."""
    raw = read_table(spark, base_dir, table)
    total = F.trim(F.col("TotalCharges").cast("string")).try_cast("double")
    return raw.withColumns({
        "TotalCharges": total,
        "_src_file": F.col("_metadata.file_path"),
        "_src_row": F.col("_metadata.row_index"),
    })


def latest_per_customer(df: DataFrame) -> DataFrame:
    """One row per customerID: the last in stored order wins."""
    cols = [c for c in df.columns if c != "customerID"]
    packed = F.max_by(F.struct(*cols), F.struct("_src_file", "_src_row")).alias("_r")
    return df.groupBy("customerID").agg(packed).select("customerID", *[F.col(f"_r.{c}").alias(c) for c in cols])
