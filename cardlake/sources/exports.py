"""Table exports for external tools: plain Parquet directories with stable paths across runs."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources.files import Location, ManagedFolder


class ExportFolder:
    """An export directory where `<folder>/<name>` holds only the latest snapshot of a table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def publish(self, name: str, df: DataFrame) -> None:
        """Stage a table and rename it into place, so a failed write leaves the export intact.

        The previous export is archived under `_earlier`. The path briefly does not exist between
        the two renames.
        """
        staging_dir = ManagedFolder(self.spark, f"{self.folder}/_drafts", name)
        df.write.mode("append").parquet(staging_dir.path)
        target_dir = Location(self.spark, self.path(name))
        if target_dir.exists():
            archive_dir = ManagedFolder(self.spark, f"{self.folder}/_earlier", name)
            target_dir.move_to(Location(self.spark, f"{archive_dir.path}/{name}"))
        staging_dir.move_to(target_dir)
