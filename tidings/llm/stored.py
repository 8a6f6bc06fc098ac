"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os.path

from pyspark.sql import DataFrame

from tidings.sources.tables import work_dir

#: Folders that this process has made and not removed.
_made: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read again.

    What follows reads the stored rows instead of computing them anew, also
    after an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    _made.add(os.path.basename(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove what :func:`stored` wrote for ``tables``, once everything that reads them is stored itself."""
    for table in tables:
        for folder in {os.path.dirname(file) for file in table.inputFiles()}:
            if os.path.basename(folder) in _made:
                path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
                _made.discard(os.path.basename(folder))
