"""Read and write Parquet drops in the landing zone: `<root>/<system>/<entity>/yyyy/MM/dd`."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubwright.functions.columns import ColumnOrName
from hubwright.operators.encoding import repair_text_columns
from hubwright.session import map_in_parallel
from hubwright.sources.datasets import (
    DATASETS,
    PERSON_KEY,
    Dataset,
    drop_lineage_columns,
)
from hubwright.sources.files import Folder
from hubwright.sources.tables import Tables, get_compressed_writer, get_spark_session


def drop_date(path: ColumnOrName) -> Column:
    """Extract the first date from a landing file path, or null if it is missing or invalid."""
    date_path = F.regexp_extract(path, "/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.translate(date_path, "/", "-").try_cast("date")


def write_drop(df: DataFrame, root: str, dataset: Dataset, day: date) -> DataFrame:
    """Write a daily drop, overwriting any existing drop for that day, and read it back.

    The write is atomic. Lineage columns and the internal customer key are excluded.
    """
    spark = df.sparkSession
    output_df = drop_lineage_columns(df).drop(PERSON_KEY)
    month_dir = Folder(spark, f"{dataset.folder(root)}/{day:%Y/%m}")
    with month_dir.publishing(f"{day:%d}", replace=True) as staging_path:
        get_compressed_writer(output_df).parquet(staging_path)
    return spark.read.schema(output_df.schema).parquet(f"{month_dir.path}/{day:%d}")


def read_drop(spark: SparkSession, root: str, dataset: Dataset, day: date) -> DataFrame:
    return spark.read.parquet(f"{dataset.folder(root)}/{day:%Y/%m/%d}")


def has_drop(spark: SparkSession, root: str, dataset: Dataset, day: date) -> bool:
    return Folder(spark, dataset.folder(root)).exists(f"{day:%Y/%m/%d}")


def publish_drop(df: DataFrame, root: str, dataset: Dataset, day: date) -> DataFrame:
    """Repair text encoding errors, then write the drop with `write_drop`."""
    return write_drop(repair_text_columns(df), root, dataset, day)


def publish_drops(drops: Tables, root: str, day: date) -> dict[str, DataFrame]:
    """Publish one day's drops for multiple datasets in parallel."""

    def publish(name: str) -> DataFrame:
        return publish_drop(drops[name], root, DATASETS[name], day)

    return dict(zip(drops, map_in_parallel(get_spark_session(drops), publish, drops)))
