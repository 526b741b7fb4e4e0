"""The stage: a directory of CSV files awaiting ingestion."""

import re
from collections.abc import Collection, Iterable, Sequence
from functools import cached_property, partial, reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import broadcast_if_small, lookup_join
from rollcall.parallel import run_concurrently
from rollcall.session import get_shuffle_partitions, clone_session
from rollcall.sources.csv_format import (
    FEED_FORMAT,
    CsvFormat,
    number_lines,
    split_file_contents,
)
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import FEEDS, Feed
from rollcall.sources.stage_tasks import (
    arrow_location,
    make_file_writer,
    make_head_reader,
)
from rollcall.storage.columns import to_ddl, create_empty_df, text_columns
from rollcall.storage.files import Folder, file_count, list_input_paths
from rollcall.storage.scratch import materialize, new_scratch_path
from rollcall.storage.warehouse import Warehouse

UPLOADS = {
    "file_id": "bigint",
    **text_columns("file_name", "feed"),
    "last_modified": "timestamp_ntz",
    "checksum": "string",
    "text_bytes": "bigint",
    "stored_name": "string",
    "stored_bytes": "bigint",
}
_LINE_SCHEMA = {
    **text_columns("stored_name", "file_name", "feed"),
    "file_id": "bigint",
    "last_modified": "timestamp_ntz",
    "line_number": "bigint",
    "record": "string",
}
_FILE_COLUMNS = [name for name in _LINE_SCHEMA if name in UPLOADS]
_UPLOAD_LOG = "uploads"
_LINE_COLUMNS = ("_metadata.file_block_start AS block_start", "value AS line")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

WHOLE_FILE_BYTES = 4 * 2**20

# Opening a file takes about as long as parsing this many bytes.
_FILE_OPEN_COST_BYTES = 16 * 2**10
_MIN_TASK_BYTES = 2**20
_MOST_TASK_BYTES = 128 * 2**20


def _find_unstaged_uploads(
    uploads_df: DataFrame, staged_df: DataFrame
) -> DataFrame | None:
    """Return the uploads not yet staged, or None. IDs are resolved first to avoid reading older file contents."""
    new_ids_df = materialize(
        uploads_df.select("file_id").join(staged_df, "file_id", "left_anti")
    )
    min_id = new_ids_df.agg(F.min("file_id")).first()[0]
    return (
        None
        if min_id is None
        else lookup_join(
            uploads_df.filter(F.col("file_id") >= min_id),
            new_ids_df,
            "file_id",
            even=True,
        )
    )


def _feed_from_path_sql(path: str) -> str:
    """Build SQL that infers the feed from a case-insensitive prefix of the file name, or else of a parent directory."""
    file_cases = (
        f"WHEN {path} RLIKE '(?i)(^|/){feed.name}[^/]*$' THEN '{feed.name}'"
        for feed in FEEDS
    )
    dir_cases = (
        f"WHEN {path} RLIKE '(?i)(^|/){feed.name}' THEN '{feed.name}'" for feed in FEEDS
    )
    return f"CASE {' '.join(file_cases)} {' '.join(dir_cases)} END"


def _compute_content_digests(lines_df: DataFrame) -> DataFrame:
    """Compute one digest per file in a text scan, regardless of file size, compression or input splits.

    The digest combines the sum of the line hashes with their sum weighted by line number. Each block is
    aggregated independently, then adjusted for its line offset within the file.
    """
    hashed_df = lines_df.selectExpr(
        "stored_name",
        "block_start",
        "CAST(shiftright(xxhash64(line), 8) AS decimal(17,0)) AS hash",
        "CAST(monotonically_increasing_id() % shiftleft(1L, 33) AS decimal(10,0)) AS position",
    )
    blocks_df = hashed_df.groupBy("stored_name", "block_start").agg(
        F.expr("count(*) AS lines"),
        F.expr("min(position) AS first"),
        F.expr("sum(hash) AS plain"),
        F.expr("sum(hash * position) AS weighted"),
    )
    offset_sql = "sum(lines) OVER (PARTITION BY stored_name ORDER BY block_start) - lines - first"
    digest_sql = "sha2(concat_ws(' ', sum(lines), sum(plain), sum(weighted + shift * plain)), 256) AS digest"
    return (
        blocks_df.withColumn("shift", F.expr(offset_sql))
        .groupBy("stored_name")
        .agg(F.expr(digest_sql))
    )


def _get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap file listing parallelism.

    By default, Spark runs one task per subdirectory, and the task metrics are far larger than the listing itself.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
        * spark.sparkContext.defaultParallelism
    }


def _compute_task_bytes(spark: SparkSession, extents: Iterable[Row]) -> int:
    bytes_per_task = sum(extent.work for extent in extents) // (
        2 * spark.sparkContext.defaultParallelism
    )
    return min(max(bytes_per_task, _MIN_TASK_BYTES), _MOST_TASK_BYTES)


def _create_read_session(spark: SparkSession, task_bytes: int) -> SparkSession:
    """Create a session that partitions scans deterministically, even as the cluster scales.

    It also lowers the file open cost. By default, Spark packs at most 32 files into a task however small they
    are, which would leave the landing tables as fragmented as the stage.
    """
    partition_settings = {
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES,
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.minPartitionNum": 1,
    }
    return clone_session(spark, partition_settings | _get_listing_settings(spark))


class Stage:
    """A staging directory, populated either by ``put`` or by external file drops.

    ``put`` stores each upload under its ID, so re-sent files do not overwrite each other, and records names and
    timestamps in an upload log. A dropped file is identified by its path relative to the stage. Its feed is
    inferred from the prefix of its file name, falling back to that of a parent directory.

    Uncompressed ``.csv`` files up to ``whole_file_bytes`` are read whole, which avoids a shuffle. All other files
    are read line by line, with one task per block. Both modes produce the same lines.
    """

    def __init__(
        self, spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.whole_file_bytes = whole_file_bytes
        self._log = Warehouse(spark, self.folder / "_log")
        self._scans: dict[tuple[str, bool, int], DataFrame] = {}

    def put(self, uploads_df: DataFrame, in_subfolders: bool = False) -> None:
        """Write unstaged uploads to the stage from the executors, compressing those named *.gz.

        With ``in_subfolders``, each file is written under ``<feed>/<file_id>/``, which becomes part of its name.
        """
        prefix_sql = f"if(feed IN {tuple(feed.name for feed in FEEDS)}, feed, 'other')"
        suffix_sql = "if(endswith(file_name, '.gz'), '.csv.gz', '.csv')"
        subdir_sql = (
            f"printf('%s/%d/', {prefix_sql}, file_id)" if in_subfolders else "''"
        )
        with self._log.transaction("PUT", only_if_changed=True) as tx:
            if _UPLOAD_LOG in tx.tables:
                uploads_df = _find_unstaged_uploads(uploads_df, tx.read(_UPLOAD_LOG))
            if uploads_df is None:
                return
            files_df = uploads_df.selectExpr(
                "file_id",
                f"{subdir_sql} || file_name AS file_name",
                "feed",
                "last_modified",
                "sha2(content, 256) AS checksum",
                "bigint(octet_length(content)) AS text_bytes",
                f"{subdir_sql} || printf('%s-%019d%s', {prefix_sql}, file_id, {suffix_sql}) AS stored_name",
                "binary(content) AS content",
            )
            tx.append(
                _UPLOAD_LOG,
                files_df.mapInArrow(
                    make_file_writer(self.folder.path), to_ddl(UPLOADS)
                ),
            )

    @property
    def is_logged(self) -> bool:
        """Whether the stage has an upload log, meaning it is populated by ``put``."""
        return self._log.version > 0

    def catalog(self, feeds: Sequence[Feed] | None = None) -> DataFrame:
        """Return one ``UPLOADS`` row per staged file. No file is opened, so dropped files have an empty checksum."""
        # Invalidate the cached scans: the catalog may include files that arrived after they were listed.
        self._scans = {}
        return filter_by_feeds(
            self._log.read(_UPLOAD_LOG) if self.is_logged else self._dropped_files(),
            feeds,
        )

    def uploads(self, feeds: Sequence[Feed] | None = None) -> DataFrame:
        """Return the ``catalog`` with a checksum for every file."""
        return self.with_checksums(self.catalog(feeds))

    def with_checksums(self, files_df: DataFrame) -> DataFrame:
        """Add content checksums to the given ``catalog`` rows. Files outside their extents are not opened."""
        if self.is_logged:
            return files_df
        files_df = materialize(files_df)
        if not (extents := self._extents(files_df.filter("stored_bytes > 0"))):
            return files_df
        lines_df = self.scan_around(extents.values(), by_line=True).filter(
            self.is_within(extents.values())
        )
        hashed_df = files_df.join(
            _compute_content_digests(lines_df), "stored_name", "left"
        )
        return materialize(
            hashed_df.withColumn("checksum", F.coalesce("digest", "checksum")).select(
                *UPLOADS
            )
        )

    def listing(self) -> DataFrame:
        """List the non-empty files reported by the file system. Files are opened only if ``content`` is used."""
        return self._scan(
            clone_session(self.spark, _get_listing_settings(self.spark)),
            self.folder.path,
            by_line=False,
        )

    def file_count(self) -> int:
        return file_count(self.listing())

    def select(
        self,
        uploads_df: DataFrame,
        feeds: Sequence[Feed] = FEEDS,
        csv: CsvFormat = FEED_FORMAT,
    ) -> "StagedFiles":
        """Prepare the given ``catalog`` rows for reading, each according to its ``feed`` column."""
        return StagedFiles(self, uploads_df, self._extents(uploads_df), feeds, csv)

    def first_lines(
        self,
        uploads_df: DataFrame,
        num_records: int,
        feed: Feed,
        csv: CsvFormat = FEED_FORMAT,
    ) -> DataFrame:
        """Read the header and at least ``num_records`` records of each file, parsed as ``feed``.

        The result includes ``line_number`` and ``record``. Only the start of each file is read, unless the stage
        is on a file system that only Spark can access.
        """
        files_df = uploads_df.filter("stored_bytes > 0")
        if location := arrow_location(self.folder.path):
            repartitioned_df = files_df.repartition(
                get_shuffle_partitions(self.spark), "file_id"
            ).select(*UPLOADS)
            reader = make_head_reader(location, num_records, feed.multiline, csv)
            heads_df = repartitioned_df.mapInArrow(
                reader, to_ddl(UPLOADS | {"content": "string"})
            )
            return split_file_contents(
                heads_df.filter("content <> ''"), feed.multiline, csv
            )
        lines_df = self.select(
            files_df.withColumn("feed", F.lit(feed.name)), [feed], csv
        ).lines()
        return lookup_join(
            lines_df.select("file_id", "line_number", "record"), files_df, "file_id"
        )

    def scan_around(self, extents: Collection[Row], by_line: bool) -> DataFrame:
        """Scan the directory containing the extents, by file as in ``listing`` or by line for ``number_lines``.

        Scans are cached until the next ``catalog`` call and shared by extents of similar size, so the batches of
        a load do not repeat the file listing.
        """
        scan_cache = self._scans
        scan_dir = self._folder_around(extents)
        task_bytes = _compute_task_bytes(self.spark, extents)
        cache_key = scan_dir, by_line, task_bytes.bit_length()
        if cache_key not in scan_cache:
            scan_cache[cache_key] = self._scan(
                _create_read_session(self.spark, task_bytes), scan_dir, by_line
            )
        return scan_cache[cache_key]

    def stream_lines(self, feed: Feed, files_per_batch: int) -> DataFrame:
        """Stream lines from the feed's files as they arrive, as input for ``number_lines``."""
        partition_settings = {"spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES}
        read_session = clone_session(
            self.spark, partition_settings | _get_listing_settings(self.spark)
        )
        reader = read_session.readStream.schema("value string").option(
            "maxFilesPerTrigger", files_per_batch
        )
        lines_df = self._located(
            reader.text(self.folder.path, lineSep="\n", recursiveFileLookup=True),
            *_LINE_COLUMNS,
        )
        return lines_df.filter(f"{_feed_from_path_sql('stored_name')} = '{feed.name}'")

    @property
    def is_read_whole(self) -> Column:
        return F.expr(
            f"endswith(stored_name, '.csv') AND stored_bytes <= {self.whole_file_bytes:d}"
        )

    def is_within(self, extents: Iterable[Row]) -> Column:
        """Build a scan predicate that lets Spark prune files outside the extents' name and time ranges.

        Spark re-evaluates it for every line of the remaining files, so it must avoid regular expressions.
        """

        def build_extent_predicate(extent: Row) -> Column:
            in_name_range = F.col("stored_name").between(
                extent.first_name, extent.last_name
            )
            if self.is_logged:
                return in_name_range
            matches_feed = reduce(
                or_, map(F.lower("stored_name").contains, extent.named_feeds)
            )
            # The upload time equals the file system's modification time only for dropped files.
            return (
                in_name_range
                & matches_feed
                & F.expr(f"stored_at >= TIMESTAMP_LTZ '{extent.oldest}Z'")
            )

        return reduce(or_, map(build_extent_predicate, extents))

    def _extents(self, uploads_df: DataFrame) -> dict[str, Row]:
        extents_df = uploads_df.groupBy("feed").agg(
            F.expr("count(*) AS files"),
            F.expr("min(stored_name) AS first_name"),
            F.expr("max(stored_name) AS last_name"),
            F.expr("min(last_modified) AS oldest"),
            F.expr(
                f"collect_set(coalesce({_feed_from_path_sql('stored_name')}, '')) AS named_feeds"
            ),
            F.bool_and(self.is_read_whole).alias("all_read_whole"),
            F.expr(f"sum(stored_bytes + {_FILE_OPEN_COST_BYTES}) AS work"),
        )
        return {extent.feed: extent for extent in extents_df.collect()}

    def _folder_around(self, extents: Iterable[Row]) -> str:
        """Return the files' deepest common directory whose path Spark cannot mistake for a glob pattern."""
        common_prefix = commonprefix(
            [
                name
                for extent in extents
                for name in (extent.first_name, extent.last_name)
            ]
        )
        subdir = re.match(r"([\w.=-]+/)*", common_prefix)[0].rstrip("/")
        # In a streaming sink's output directory, Spark would use the sink's metadata log instead of listing files.
        if (
            subdir
            and self.folder.has(subdir)
            and not self.folder.has(f"{subdir}/_spark_metadata")
        ):
            return self.folder / subdir
        return self.folder.path

    def _scan(self, session: SparkSession, scan_dir: str, by_line: bool) -> DataFrame:
        if by_line:
            return self._located(
                session.read.text(scan_dir, lineSep="\n", recursiveFileLookup=True),
                *_LINE_COLUMNS,
            )
        return self._located(
            session.read.load(scan_dir, "binaryFile", recursiveFileLookup=True),
            "content",
        )

    def _name_of(self, uri_col: str) -> str:
        """Build SQL for a file's path relative to the stage, still percent-encoded."""
        slash_count_sql = f"{self.folder.depth} + if(contains({uri_col}, '://'), 3, 1)"
        return f"substring({uri_col}, length(substring_index({uri_col}, '/', {slash_count_sql})) + 2) AS stored_name"

    def _located(self, scan_df: DataFrame, *columns: str) -> DataFrame:
        metadata_columns = (
            "_metadata.file_size AS stored_bytes",
            "_metadata.file_modification_time AS stored_at",
        )
        return scan_df.selectExpr(
            self._name_of("_metadata.file_path"), *metadata_columns, *columns
        )

    def _dropped_files(self) -> DataFrame:
        listing_df = self.listing()
        return (
            list_input_paths(self.spark, listing_df)
            .selectExpr(self._name_of("path"))
            .join(listing_df.drop("content"), "stored_name", "left")
            .fillna({"stored_bytes": 0})
            .selectExpr(
                "shiftrightunsigned(xxhash64(stored_name, stored_bytes, stored_at), 1) AS file_id",
                "url_decode(replace(stored_name, '+', '%2B')) AS file_name",
                f"{_feed_from_path_sql('stored_name')} AS feed",
                f"timestampadd(MICROSECOND, unix_micros(coalesce(stored_at, now())), {_EPOCH}) AS last_modified",
                "'' AS checksum",
                "if(endswith(stored_name, '.gz') AND stored_bytes > 0, NULL, stored_bytes) AS text_bytes",
                "stored_name",
                "stored_bytes",
            )
        )


class StagedFiles:
    """A selection of staged files that reuses one file listing across reads.

    ``extents`` holds each feed's range of file names and timestamps. Files outside these ranges are not opened.
    """

    def __init__(
        self,
        stage: Stage,
        uploads_df: DataFrame,
        extents: dict[str, Row],
        feeds: Sequence[Feed],
        csv: CsvFormat,
    ):
        self.uploads = uploads_df
        self.count: int = sum(extent.files for extent in extents.values())
        self.feeds = [feed for feed in feeds if feed.name in extents]
        self._stage = stage
        self._extents = extents
        self._csv = csv

    def size(self, feed: Feed) -> int:
        """Return the approximate total size of the feed's files in bytes."""
        return self._extents[feed.name].work

    def lines(
        self, feeds: Sequence[Feed] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return every header, record and empty line with its ``line_number`` and file ID, name, feed and timestamp.

        ``feeds`` and ``among``, a subset of the uploads, optionally filter the files.
        """
        feeds = self.feeds if feeds is None else feeds
        uploads_df = (self.uploads if among is None else among).select(*_FILE_COLUMNS)
        line_dfs = [create_empty_df(self._stage.spark, _LINE_SCHEMA)]
        for multiline in sorted({feed.multiline for feed in feeds}):
            in_extents = self._within_extents(
                feed for feed in feeds if feed.multiline == multiline
            )
            contents_df = self._small_texts.filter(in_extents).select(
                "stored_name", "content"
            )
            line_dfs.append(
                split_file_contents(
                    broadcast_if_small(uploads_df).join(contents_df, "stored_name"),
                    multiline,
                    self._csv,
                )
            )
        for feed in feeds:
            if feed in self._numbered_lines:
                line_dfs.append(
                    lookup_join(self._numbered_lines[feed], uploads_df, "stored_name")
                )
        return union_by_name(line_dfs)

    def _within_extents(self, feeds: Iterable[Feed]) -> Column:
        return self._stage.is_within(self._extents[feed.name] for feed in feeds)

    @cached_property
    def _small_texts(self) -> DataFrame:
        return self._stage.scan_around(self._extents.values(), by_line=False).filter(
            self._stage.is_read_whole
        )

    @cached_property
    def _numbered_lines(self) -> dict[Feed, DataFrame]:
        """Numbered lines of the files that are not read whole, for each feed that has such files."""
        feeds = [
            feed for feed in self.feeds if not self._extents[feed.name].all_read_whole
        ]
        if not feeds:
            return {}
        lines_df = self._stage.scan_around(self._extents.values(), by_line=True).filter(
            ~self._stage.is_read_whole
        )

        def number_feed_lines(feed: Feed) -> tuple[Feed, DataFrame]:
            return feed, number_lines(
                lines_df.filter(self._within_extents([feed])), feed.multiline, self._csv
            )

        return dict(
            run_concurrently(
                self._stage.spark, *(partial(number_feed_lines, feed) for feed in feeds)
            )
        )


def filter_by_path(uploads_df: DataFrame, path: str) -> DataFrame:
    """Return the uploads at or below a stage-relative path, where ``*`` is a wildcard for any characters."""
    pattern = re.sub(r"[\\%_]", r"\\\g<0>", path.strip("/") or "*").replace("*", "%")
    return uploads_df.filter(
        F.col("file_name").like(pattern) | F.col("file_name").like(f"{pattern}/%")
    )


def filter_by_feeds(uploads_df: DataFrame, feeds: Sequence[Feed] | None) -> DataFrame:
    """Return the uploads for the given feeds. None selects all uploads, including those with an unknown feed."""
    return (
        uploads_df
        if feeds is None
        else uploads_df.filter(F.col("feed").isin([feed.name for feed in feeds]))
    )


def read_uploads_table(
    spark: SparkSession, source_dir: str, feeds: Sequence[Feed] | None
) -> DataFrame | None:
    """Read the ``stage_files`` table in ``source_dir``, or return None if the directory holds CSV files instead."""
    source = Landing(spark, source_dir)
    return (
        filter_by_feeds(source.table("stage_files"), feeds)
        if source.has("stage_files")
        else None
    )


def open_stage(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None,
    feeds: Sequence[Feed] | None,
    in_subfolders: bool = False,
) -> Stage:
    """Return the stage to load from.

    ``source_dir`` is either a staging directory, used as is, or contains a ``stage_files`` table of
    uploads, which are first written to ``<out_dir>/stage``.
    """
    uploads_df = read_uploads_table(spark, source_dir, feeds)
    if uploads_df is None:
        return Stage(spark, source_dir)
    stage = Stage(
        spark, f"{out_dir}/stage" if out_dir else new_scratch_path(spark, "stage")
    )
    stage.put(uploads_df, in_subfolders)
    return stage
