"""Web archives (WARC) of pages, and a fixity audit that finds damaged records in a replica.

A Merkle tree stands over each archive file: records are hashed, and so are the hashes of all
records in a range of offsets, range by range up to the whole file. Replicas are compared from the
roots down; only ranges that differ are opened, so sound files cost one comparison. Records that
have merely moved, as all do behind one that was lost, are found again by their hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.session import Steps, materialize

#: Bits of the offset that each level of the tree leaves out, from the records' ranges to the whole file.
LEVELS = [18, 22, 26, 62]

RECORD_END = "\r\n\r\n"

_length = re.compile(rb"\r\nContent-Length: *(\d+)", re.I)


def record(url: str | Column, page_id: str | Column, html: str | Column, date: str) -> Column:
    """A page as a WARC resource record; null urls and pages are empty."""
    html = F.coalesce(F.col(html) if isinstance(html, str) else html, F.lit(""))
    page_id = F.col(page_id) if isinstance(page_id, str) else page_id
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(page_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", ""),
        F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
    )
    return F.concat(head, F.lit("\r\n\r\n"), html, F.lit(RECORD_END))


def archived(pages: DataFrame, files: int, date: str) -> DataFrame:
    """Places pages in archive files: ``file``, ``offset``, ``page_id`` and ``record``.

    Pages are dealt to files by a hash of their id and content, and stand in order of id. Rows that
    repeat are records of their own, dealt evenly to all files. They travel as one row for each file
    with the number of its copies.
    """
    rows = pages.select("page_id", record("url", "page_id", "html", date).alias("record"))
    rows = rows.withColumn("own", F.xxhash64("page_id", "record"))
    # Only pages that may repeat are brought together; the others go straight to their file.
    repeats = materialize(rows.groupBy("own").count().where("count > 1").select("own"))
    single = rows.join(repeats, "own", "left_anti").withColumn("copies", F.lit(1).cast("long"))
    several = rows.join(repeats, "own", "left_semi").groupBy("page_id", "record", "own").agg(F.count("*").alias("copies"))
    rows = single.unionByName(several)
    turns = F.sequence(F.lit(0).cast("long"), F.least("copies", F.lit(files)) - 1)
    rows = rows.select("*", F.explode(turns).alias("turn"))
    file = F.pmod(F.pmod("own", F.lit(files)) + F.col("turn"), F.lit(files)).cast("int")
    here = F.floor((F.col("copies") - F.col("turn") - 1) / files) + 1
    rows = rows.select(file.alias("file"), "page_id", "record", here.alias("here")).repartition("file")
    rows = rows.select("file", "page_id", "record", F.explode(F.sequence(F.lit(1).cast("long"), "here")).alias("copy"))
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return rows.select("file", offset.alias("offset"), "page_id", "record")


def write_archives(records: DataFrame, path: str) -> None:
    """Writes records as gzipped WARC files, one folder for each ``file``, in order of ``offset``."""
    ordered = records.select("file", "offset", "record").repartition("file").sortWithinPartitions("file", "offset")
    # Each record ends in the separator, which the text writer puts back.
    body = F.expr(f"left(record, char_length(record) - {len(RECORD_END)})").alias("record")
    writer = ordered.select("file", body).write.partitionBy("file")
    writer.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files: ``file``, ``offset`` (in the unpacked file) and ``record``, binary.

    A record ends where its length says, or at the next one's first line if its header is damaged.
    An archive without files has no records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        for batch in batches:
            for file, content in zip(*(x.to_pylist() for x in batch.columns)):
                whole, at, found = gzip.decompress(content), 0, []
                while at < len(whole):
                    head = whole.find(b"\r\n\r\n", at)
                    length = _length.search(whole, at, head) if head >= 0 else None
                    end = head + 8 + int(length[1]) if length else -1
                    if end < 0 or (end != len(whole) and not whole.startswith(b"WARC/", end)):
                        end = whole.find(b"\r\n\r\nWARC/", at + 1) + 4
                        end = end if end > 4 else len(whole)
                    found.append((file, at, whole[at:end]))
                    at = end
                if found:
                    kinds = [pa.int32(), pa.int64(), pa.binary()]
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*found), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, names=["file", "offset", "record"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    schema = "file int, offset long, record binary"
    if "file" not in files.columns:  # the column comes from the names of the files' folders
        return spark.createDataFrame([], schema)
    return files.select("file", "content").mapInArrow(run, schema)


def tree(records: DataFrame) -> DataFrame:
    """Hashes of records (level 0) and of ranges of offsets: ``level``, ``file``, ``place``, ``hash`` and ``id``.

    ``id`` is a record's WARC-Record-ID, null for ranges and for records whose header has none.
    """
    digest = F.sha2(F.col("record").cast("binary"), 256)
    head = F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1)
    own_id = F.nullif(F.regexp_extract(head, r"(?i)\r\nWARC-Record-ID: *([^\r\n]+)", 1), F.lit(""))
    nodes = records.select(
        F.lit(0).alias("level"), "file", F.col("offset").alias("place"), digest.alias("hash"), own_id.alias("id")
    )
    every, below = nodes, 0
    for level, bits in enumerate(LEVELS, 1):
        inner = F.sort_array(F.collect_list(F.struct("place", "hash")))
        place = F.shiftright("place", bits - below).alias("range")
        nodes = nodes.groupBy("file", place).agg(inner.alias("inner"))
        joined = F.array_join(F.transform("inner", lambda n: F.concat_ws(":", n["place"].cast("string"), n["hash"])), ",")
        nodes = nodes.select(
            F.lit(level).alias("level"), "file", F.col("range").alias("place"), F.sha2(joined, 256).alias("hash"),
            F.lit(None).cast("string").alias("id"),
        )
        every, below = every.union(nodes), bits
    return every


def damaged(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records on which two trees differ: ``file``, ``offset`` and ``damage``.

    ``damage`` is changed, missing (from the replica) or extra; ``offset`` is the original's, for
    extra records the replica's. Trees should be stored tables, as each level is read by itself;
    below the roots, only children of differing nodes are compared. Records in them are matched by
    hash, wherever they stand in the file, then by id, and those without an id by offset.
    """
    steps, open_nodes, parent_bits = Steps(original.sparkSession, "audit"), None, LEVELS[-1]
    for level in range(len(LEVELS), -1, -1):
        bits = LEVELS[level - 1] if level else 0
        sides = []
        for nodes, name in ((original, "ours"), (replica, "theirs")):
            own = nodes.where(F.col("level") == level)
            own = own.select("file", "place", F.col("hash").alias(name), F.col("id").alias(f"{name}_id"))
            if open_nodes is not None:
                own = own.withColumn("parent", F.shiftright("place", parent_bits - bits))
                own = own.join(open_nodes, ["file", "parent"], "left_semi").drop("parent")
            sides.append(own)
        differing = sides[0].join(sides[1], ["file", "place"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        differing = steps.store(f"level-{level}", differing)
        open_nodes, parent_bits = differing.select("file", F.col("place").alias("parent")), bits
    sides = F.array(*[
        F.struct(F.lit(name == "ours").alias("ours"), F.col(name).alias("hash"), F.col(f"{name}_id").alias("id"))
        for name in ("ours", "theirs")
    ])
    rest = differing.select("file", "place", F.explode(sides).alias("r")).select("file", "place", "r.*")
    rest = _paired(rest.where("hash is not null"), "hash").where("not paired")
    rest = _paired(rest, "id").withColumn("changed", F.col("paired") & F.col("id").isNotNull())
    # A record whose header is damaged has no id; it is the one that stood in its place.
    here = Window.partitionBy("file", "place")
    replaced = (F.count("*").over(here) == 2) & (F.count("id").over(here) < 2) & ~F.bool_or("changed").over(here)
    rest = rest.withColumn("changed", F.col("changed") | replaced).where("ours or not changed")
    damage = F.when(F.col("changed"), "changed").when(F.col("ours"), "missing").otherwise("extra")
    return rest.select("file", F.col("place").alias("offset"), damage.alias("damage"))


def _paired(records: DataFrame, key: str) -> DataFrame:
    """Adds ``paired``: whether the other side of the file has a record of equal ``key``; repeats pair up in order."""
    nth = F.row_number().over(Window.partitionBy("file", key, "ours").orderBy("place"))
    both = F.count("*").over(Window.partitionBy("file", key, "nth")) == 2
    return records.withColumn("nth", nth).withColumn("paired", both).drop("nth")
