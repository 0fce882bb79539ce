"""A ledger as a list of data folders, with atomic commits.

A version names the folders that make up the ledger; nothing written before is changed::

    data/<name>/ledger/     a whole ledger, where a job rewrote it
    data/<name>/rows/       parsed rows of the upload files of one load, rejects included
    data/<name>/files/      these files, with the number of rows that each adds
    commits/v<N>            the commit record (JSON), renamed into place last

Loading files adds one folder and leaves the others alone.  Loaded rows are stored without
ids: an id follows from the place of its file among all loaded ones, in upload order, so a
file that arrives late takes its proper place without a rewrite.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.operators.ranking import rank_with_running_sums
from ventana.schema import LEDGER_COLUMNS, LEDGER_FIELDS, LEDGER_SCHEMA
from ventana.sources.fs import list_names, read_text, write_once
from ventana.sources.tables import conform_ledger

FILES_SCHEMA = "file_id bigint, uploaded_at timestamp_ntz, replace_data boolean, n bigint"
ROWS_SCHEMA = "file_id bigint, row_no int, seq bigint, reject_reason string, " + ", ".join(
    f"`{name}` {kind.simpleString()}" for name, kind in LEDGER_FIELDS if name != "id"
)


@dataclass
class Commit:
    """``base`` are the folders of a ledger whose largest id so far is ``last_id``, ``loads`` those
    of the files loaded on top of it, and ``applied`` those of all files ever loaded."""

    version: int = 0
    base: list[str] = field(default_factory=list)
    last_id: int = 0
    loads: list[str] = field(default_factory=list)
    applied: list[str] = field(default_factory=list)


class LedgerStore:
    """A ledger under ``root``, a path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> Commit | None:
        names = list_names(self.spark, f"{self.root}/commits")
        versions = [int(x[1:]) for x in names if x[:1] == "v" and x[1:].isdigit()]
        return self.commit_of(max(versions)) if versions else None

    def commit_of(self, version: int) -> Commit:
        return Commit(**json.loads(read_text(self.spark, f"{self.root}/commits/v{version}")))

    def _commit(self, commit: Commit) -> Commit:
        path = f"{self.root}/commits/v{commit.version}"
        if not write_once(self.spark, path, json.dumps(asdict(commit))):
            raise RuntimeError(f"another job has committed version {commit.version} of {self.root}")
        return commit

    def new_folder(self) -> str:
        """A folder that no version names yet."""
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def start_from(self, table: str) -> None:
        """Make the Parquet table at ``table`` the first version, where it lies; later calls do nothing."""
        if self.latest() is None:
            last = conform_ledger(self.spark.read.parquet(table)).agg(F.max("id")).first()[0]
            self._commit(Commit(1, [table], last or 0))

    def rewrite(self, ledger: DataFrame | None, folder: str | None = None) -> Commit:
        """Make ``ledger`` the whole ledger, None an empty one.  Files loaded before stay loaded and
        no id is given again.  ``folder`` may hold what the job keeps beside the ledger."""
        last, base = self.latest() or Commit(), []
        if ledger is not None:
            base = [f"{folder or self.new_folder()}/ledger"]
            ledger.write.parquet(base[0])
        given = self._files(last.loads).agg(F.sum("n")).first()[0] if last.loads else 0
        largest = conform_ledger(self.spark.read.parquet(*base)).agg(F.max("id")).first()[0] if base and not last.version else 0
        return self._commit(Commit(last.version + 1, base, max(last.last_id + (given or 0), largest or 0), [], last.applied))

    def add_load(self, folder: str) -> Commit:
        """Add the files and rows written to ``folder``."""
        last = self.latest() or Commit()
        return self._commit(Commit(last.version + 1, last.base, last.last_id, [*last.loads, folder], [*last.applied, folder]))

    def _files(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], FILES_SCHEMA)
        return self.spark.read.schema(FILES_SCHEMA).parquet(*[f"{x}/files" for x in folders])

    def applied_files(self) -> DataFrame:
        """Ids of all files loaded so far, those without a good row included."""
        return self._files((self.latest() or Commit()).applied).select("file_id").distinct()

    def rejected_rows(self) -> DataFrame:
        """Uploaded rows that could not be loaded: (file_id, row_no, reject_reason)."""
        folders = (self.latest() or Commit()).applied
        if not folders:
            return self.spark.createDataFrame([], "file_id bigint, row_no int, reject_reason string")
        rows = self.spark.read.schema(ROWS_SCHEMA).parquet(*[f"{x}/rows" for x in folders])
        return rows.where("reject_reason IS NOT NULL").select("file_id", "row_no", "reject_reason")

    def read(self, version: int | None = None) -> DataFrame | None:
        """The ledger of a version, by default the latest; None before the first."""
        commit = self.latest() if version is None else self.commit_of(version)
        if commit is None:
            return None
        files = self._files(commit.loads).where("n > 0")
        upload = F.struct("uploaded_at", "file_id")
        # From the last replacing file on, nothing older counts.
        replaced = files.where("replace_data").agg(F.max(upload).alias("last")).first()["last"] if commit.loads else None
        ledger = self.spark.createDataFrame([], LEDGER_SCHEMA)
        if commit.base and replaced is None:
            ledger = conform_ledger(self.spark.read.parquet(*commit.base))
        if not commit.loads:
            return ledger
        files = rank_with_running_sums(files, [F.asc("uploaded_at"), F.asc("file_id")], ["n"])
        if replaced is not None:
            files = files.where(upload >= F.struct(F.lit(replaced["uploaded_at"]).cast("timestamp_ntz"), F.lit(replaced["file_id"]).cast("long")))
        before = files.select("file_id", (F.col("running_n") - F.col("n") + commit.last_id).alias("before"))
        rows = self.spark.read.schema(ROWS_SCHEMA).parquet(*[f"{x}/rows" for x in commit.loads])
        rows = rows.where("reject_reason IS NULL").join(before, "file_id").withColumn("id", F.col("before") + F.col("seq"))
        return ledger.unionByName(rows.select(*LEDGER_COLUMNS))
