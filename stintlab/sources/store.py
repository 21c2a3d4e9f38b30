"""A folder of Parquet tables whose changes commit atomically, across tables.

Each change writes new Parquet folders that no reader sees yet; one commit then creates
the next numbered manifest, which lists every table's folders.  The manifest is written
under a name that no reader looks for and then renamed with overwrite off, so it appears whole
or not at all, two writers never both commit the same version, and a run that
stops before its commit leaves only unlisted folders that every reader ignores.  Readers
pin the manifest version they started with, so a replaced table's old files keep
serving them until the switch.  Tables may also adopt existing Parquet folders without
copying them; the store never deletes or rewrites files it did not write.
"""

from __future__ import annotations

import json
import re
import uuid
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFESTS = "_manifests"


class CommitConflict(RuntimeError):
    """Another writer committed the version this transaction was based on."""


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._new_array = spark.sparkContext._gateway.new_array
        self.root = root.rstrip("/")
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self._conf)

    def path(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{rel}")

    def create_new(self, rel: str, text: str) -> bool:
        """Write a new file in one step; False if it is there already."""
        folder, name = rel.rsplit("/", 1)
        written = self.path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        out = self._fs.create(written, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.path(rel).toUri(), self._conf)
        rename = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        try:
            files.rename(written, self.path(rel), self._new_array(rename, 0))
        except Py4JJavaError as error:
            self._fs.delete(written, False)
            if "FileAlreadyExistsException" in str(error.java_exception.getClass()):
                return False
            raise
        return True

    def read(self, rel: str) -> str:
        stream = self._fs.open(self.path(rel))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def list_names(self, rel: str) -> list[str]:
        p = self.path(rel)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]


def _folder_of(file: str, folders: list[str]) -> Column:
    """Which of `folders` the file named by column `file` lies in; Spark writes file names as encoded URIs."""
    path = F.url_decode(F.replace(F.regexp_replace(file, "^[a-z0-9]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    found = F.lit(None).cast("string")
    for folder in folders:
        plain = re.sub("^[a-z0-9]+:(//[^/]*)?", "", folder)
        found = F.when((path == plain) | path.startswith(f"{plain}/"), folder).otherwise(found)
    return found


class TableStore:
    """Named Parquet tables under `root` with atomic, versioned commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    # versions -------------------------------------------------------------
    def version(self) -> int:
        names = [n for n in self._fs.list_names(MANIFESTS) if n.startswith("v") and n.endswith(".json")]
        return max((int(n[1:-5]) for n in names), default=0)

    def manifest(self, version: int | None = None) -> dict:
        v = self.version() if version is None else version
        if v == 0:
            return {"version": 0, "tables": {}}
        return json.loads(self._fs.read(f"{MANIFESTS}/v{v:010d}.json"))

    def tables(self) -> list[str]:
        return sorted(self.manifest()["tables"])

    def exists(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    # reads ----------------------------------------------------------------
    def read(self, name: str, version: int | None = None) -> DataFrame:
        entry = self.manifest(version)["tables"].get(name)
        if entry is None:
            raise KeyError(f"no table {name!r} in store {self.root}")
        schema = T.StructType.fromJson(entry["schema"])
        folders = entry["folders"]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def property(self, name: str, key: str, default=None):
        entry = self.manifest()["tables"].get(name, {})
        return entry.get("properties", {}).get(key, default)

    # writes ---------------------------------------------------------------
    def begin(self) -> "Transaction":
        """A transaction based on the current version; nothing it writes is visible until commit()."""
        return Transaction(self)

    @contextmanager
    def transaction(self):
        """Stage changes to several tables and commit them as one new version on exit."""
        tx = Transaction(self)
        yield tx
        tx.commit()

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        if not self.exists(name):
            with self.transaction() as tx:
                tx.create(name, schema)

    def append(self, name: str, df: DataFrame) -> None:
        with self.transaction() as tx:
            tx.append(name, df)

    def overwrite(self, name: str, df: DataFrame) -> None:
        with self.transaction() as tx:
            tx.overwrite(name, df)

    def adopt(self, name: str, folder: str, schema: T.StructType) -> None:
        """List an existing Parquet folder or file as the table's data, without copying or changing it."""
        with self.transaction() as tx:
            tx.create(name, schema, folders=[folder], replace=True)


class Transaction:
    def __init__(self, store: TableStore):
        self.store = store
        self.base = store.version()
        self.tables = json.loads(json.dumps(store.manifest(self.base)["tables"]))
        self.changed = False

    def _new_folder(self, name: str) -> str:
        return f"{self.store.root}/{name}/part-{uuid.uuid4().hex}"

    def create(self, name: str, schema: T.StructType, folders=None, replace: bool = False) -> None:
        if name in self.tables and not replace:
            return
        self.tables[name] = {"schema": json.loads(schema.json()), "folders": list(folders or []), "properties": {}}
        self.changed = True

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        df.write.mode("errorifexists").parquet(folder)
        if name not in self.tables:
            self.create(name, df.schema)
        return folder

    def append(self, name: str, df: DataFrame) -> str:
        """Write `df` as a new folder of the table, listed once the transaction commits; returns the folder."""
        folder = self._write(name, df)
        self.tables[name]["folders"].append(folder)
        self.changed = True
        return folder

    def overwrite(self, name: str, df: DataFrame) -> str:
        """Write `df` as the table's only folder once the transaction commits; old files stay for old readers."""
        folder = self._write(name, df)
        self.tables[name]["folders"] = [folder]
        self.tables[name]["schema"] = json.loads(df.schema.json())
        self.changed = True
        return folder

    def delete(self, name: str, keys: DataFrame, on: str) -> None:
        """Take out every row whose `on` is among `keys`; only the folders that hold such rows are written anew."""
        spark, entry = self.store.spark, self.tables[name]
        rows = spark.read.schema(T.StructType.fromJson(entry["schema"]))
        if not entry["folders"]:
            return
        found = rows.parquet(*entry["folders"]).select(on, F.input_file_name().alias("_file"))
        found = found.join(keys.select(on), on, "left_semi").select(_folder_of("_file", entry["folders"]).alias("folder"))
        touched = {row.folder for row in found.distinct().collect()}
        if touched:
            held = rows.parquet(*sorted(touched)).join(keys.select(on), on, "left_anti")
            folder = self._write(name, held.select(*[f["name"] for f in entry["schema"]["fields"]]))
            entry["folders"] = [f for f in entry["folders"] if f not in touched] + [folder]
            self.changed = True

    def set_property(self, name: str, key: str, value) -> None:
        self.tables[name].setdefault("properties", {})[key] = value
        self.changed = True

    def commit(self) -> int:
        if not self.changed:
            return self.base
        version = self.base + 1
        text = json.dumps({"version": version, "tables": self.tables}, indent=1, sort_keys=True)
        if not self.store._fs.create_new(f"{MANIFESTS}/v{version:010d}.json", text):
            raise CommitConflict(f"version {version} of {self.store.root} was committed by another writer")
        return version
