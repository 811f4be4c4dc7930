"""CSV exports to a fixed directory for external consumers."""

import uuid

from pyspark.sql import DataFrame

from tallymill.sources.files import SharedPath
from tallymill.sources.scratch import draft_folder, new_scratch_path

# These options produce RFC 4180 files with a header, in which all strings round-trip losslessly.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    df: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>``, one directory per partition, and read the files back.

    File names are fixed, and a rerun overwrites them only after all new files are staged. Nothing is
    deleted: stale files are truncated to their header. Files are replaced one at a time, so a run
    interrupted during that step must be repeated.
    """
    spark = df.sparkSession
    partition_columns = [partition_by] if partition_by else []
    header = [column for column in df.columns if column not in partition_columns]
    if len(header) < 2:
        raise ValueError(
            "CSV files need two columns: a lone null would be a blank line, which readers skip"
        )
    root = output_dir or new_scratch_path(spark, "output")
    target = SharedPath(spark, f"{root}/{name}")
    with draft_folder(spark, root) as staging:
        df.hint("rebalance", *partition_columns).write.options(
            **CSV_OPTIONS
        ).partitionBy(*partition_columns).csv(staging.uri)
        target.make_folder()
        subdirs = (
            {*staging.names(f"{partition_by}=*"), *target.names(f"{partition_by}=*")}
            if partition_columns
            else {""}
        )
        for subdir in subdirs:
            _overwrite_export_files(
                target.child(subdir), staging.child(subdir), name, header
            )
    # Use a null marker that matches no real value so the reader distinguishes empty strings from nulls.
    reader = spark.read.schema(df.schema).options(
        nullValue=uuid.uuid4().hex, **CSV_OPTIONS
    )
    return (
        reader.option("pathGlobFilter", f"{name}-*.csv")
        .csv(target.uri)
        .select(df.columns)
    )


def _overwrite_export_files(
    target: SharedPath, staging: SharedPath, name: str, header: list[str]
) -> None:
    target.make_folder()
    part_files = {
        f"{name}-{index:05}.csv": staging.child(part)
        for index, part in enumerate(staging.names("part-*"))
    }
    for stale_name in set(target.names(f"{name}-*.csv")) - part_files.keys():
        part_files[stale_name] = staging.child(stale_name)
        part_files[stale_name].create(",".join(header) + "\n")
    for file_name, part in part_files.items():
        target.child(file_name).take_content_of(part)
