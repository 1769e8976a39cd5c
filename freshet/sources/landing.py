"""Restore the landing folder, which an archive stores as a table of paths and binary payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr

from freshet.sources import blobs

# A path with an empty, "." or ".." segment is not a valid file path inside the landing folder.
_UNSAFE_SEGMENT_PATTERN = r"(\A|/)\.{0,2}(/|\z)"


def restore_area(landing_files_df: DataFrame, area: str, folder: str) -> DataFrame:
    """Write the archived files under ``<area>/`` to a folder.

    Modification times cannot be preserved, so each ``path`` is returned with its ``modified_at``.
    """
    path = col("file_path")
    area_files_df = landing_files_df.filter(
        path.startswith(f"{area}/") & ~path.rlike(_UNSAFE_SEGMENT_PATTERN)
    )
    restored_df = area_files_df.withColumn("path", substr(path, lit(len(area) + 2)))
    blobs.write_files(restored_df, folder)
    return restored_df.select("path", "modified_at")
