"""Staged file operations that Spark data sources lack: writing to an exact file name and reading a file's head.

Both run on the executors using Arrow file systems, which take credentials from the environment rather than the
Spark configuration. The task functions do not depend on this package.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa

from rollcall.sources.csv_format import CsvFormat

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Maps each Hadoop URI scheme that Arrow supports to its Arrow prefix.
to_arrow_location = {
    "file": "",
    "hdfs": "hdfs:",
    "s3": "s3:",
    "s3a": "s3:",
    "gs": "gs:",
}


def arrow_location(hadoop_path: str) -> str | None:
    """Convert a qualified Hadoop path to an Arrow location, or return None if its scheme is unsupported."""
    scheme, _, rest = hadoop_path.partition(":")
    return to_arrow_location[scheme] + rest if scheme in to_arrow_location else None


def make_file_writer(stage_dir: str) -> Task:
    """Build a task that writes each row's ``content`` to ``stored_name`` and replaces it with ``stored_bytes``."""
    location = arrow_location(stage_dir)
    if location is None:
        raise ValueError(
            f"uploads cannot be put into {stage_dir}; the schemes for that are {', '.join(to_arrow_location)}"
        )

    def write_files(batches):
        import gzip
        import uuid

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(location)
        fs.create_dir(root)
        for batch in batches:
            sizes = []
            for name, content in zip(
                batch["stored_name"].to_pylist(), batch["content"], strict=True
            ):
                data = content.as_py()
                if name.endswith(".gz"):
                    data = gzip.compress(data, compresslevel=1, mtime=0)
                if subdir := name.rpartition("/")[0]:
                    fs.create_dir(f"{root}/{subdir}")
                # Spark skips dotfiles when listing, so readers never see partial output from a failed task.
                temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(data)
                fs.move(temp_path, f"{root}/{name}")
                sizes.append(len(data))
            yield batch.drop_columns("content").append_column(
                "stored_bytes", pa.array(sizes, pa.int64())
            )

    return write_files


def make_head_reader(
    location: str, num_records: int, multiline: bool, csv: CsvFormat
) -> Task:
    """Build a task that reads only the header and first ``num_records`` records of each row's file into ``content``."""
    header_lines = csv.header_lines
    quote = csv.quote.encode()
    open_quote_lines = csv.open_quote_lines

    def iter_head_lines(lines):
        record_count = 0
        in_quotes = False
        quoted_line_count = 0
        for line_number, line in enumerate(lines, 1):
            if line_number > header_lines:
                if record_count == num_records:
                    return
                in_quotes ^= multiline and line.count(quote) % 2 == 1
                quoted_line_count = quoted_line_count + 1 if in_quotes else 0
                record_count += (
                    quoted_line_count % open_quote_lines == 0
                    if in_quotes
                    else line not in (b"\n", b"\r\n")
                )
            yield line

    def read_heads(batches):
        import io
        from urllib.parse import unquote

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(location)
        for batch in batches:
            heads = []
            for name in batch["stored_name"].to_pylist():
                with io.BufferedReader(
                    fs.open_input_stream(f"{root}/{unquote(name)}")
                ) as lines:
                    heads.append(
                        b"".join(iter_head_lines(lines)).decode(errors="replace")
                    )
            yield batch.append_column("content", pa.array(heads, pa.string()))

    return read_heads
