"""Read and write compressed token id files that give a trainer random access to individual documents.

Files use the Zstandard seekable format. Each document is one frame of little-endian ids, 16-bit if the vocabulary fits
and 32-bit otherwise, and a skippable frame lists the document ids. The Parquet table ``manifest`` is written last and
lists the files; running ``zstd -d`` on them in order gives the raw token stream. Unlisted files are orphans from failed
task attempts and are never read.

Tasks open the files through PyArrow, so the folder must be on a PyArrow-supported filesystem shared by all executors.
"""

import io
import posixpath
import uuid
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from visitsift.llm.frames import SLICE_BYTES, Arrays, Batches, slice_batches
from visitsift.llm.pieces import ids_type, split_independent_pieces, pack_ids
from visitsift.llm.seekable import SeekableReader, SeekableWriter
from visitsift.llm.words import counts_to_offsets, to_utf8_buffer
from visitsift.sources import storage

_MANIFEST_SCHEMA = "part int, name string, id_bytes int, n_docs long, n_tokens long, first_doc long, last_doc long"
_MAX_CACHED_PIECES = 1 << 20
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_CALL = 2048


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, level: int = 3
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the documents in ascending ``doc_id`` order.

    A null or empty text is written as just ``end_id``. Special token strings in a text are encoded as ordinary text.
    Null ids sort last, ties on id are broken by text hash, and duplicate rows are all written. Other columns are
    ignored. Empty input produces an empty manifest. Raises ``FileExistsError`` if ``folder`` already has a manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    storage.ensure_folder(spark, folder)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_type = np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    # Python workers reuse broadcast values, so the cache of encoded pieces persists across tasks.
    shared = spark.sparkContext.broadcast((tokenizer, {}))
    write = partial(
        _write_part,
        folder=storage.qualify_path(spark, folder),
        shared=shared,
        id_type=id_type,
    )

    sort_cols = [asc_nulls_last("doc_id"), col("text_hash")]
    sorted_docs = docs.select(
        "text", col("doc_id").cast("long"), xxhash64("text").alias("text_hash")
    )
    sorted_docs = sorted_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    with storage.temporary_folder(spark, "token-files") as tmp_dir:
        manifest = storage.materialize(
            sorted_docs.mapInArrow(
                partial(write, end_id=end_id, level=level), _MANIFEST_SCHEMA
            ),
            tmp_dir,
        )
        token_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        manifest.withColumn("first_token", token_offset).write.parquet(
            f"{folder}/manifest"
        )
    shared.unpersist()


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for all documents, or for those in ``doc_ids`` that exist.

    ``start`` is the document's offset in the full token stream. Only the requested frames are decompressed, and each is
    verified against its checksum. With ``packed``, ``ids`` is a BINARY of little-endian 32-bit integers, not an array.
    """
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    schema = StructType.fromDDL(
        f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}"
    )
    arrow_schema = to_arrow_schema(schema)
    folder_uri = storage.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for *columns, ids in _read_part(folder_uri, entry, requested_ids):
                yield pa.record_batch(
                    [*columns, pack_ids(ids) if packed else ids], schema=arrow_schema
                )

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, first_token long").parquet(
        f"{folder}/manifest"
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _write_part(
    batches: Batches,
    folder: str,
    shared: Broadcast,
    id_type: np.dtype,
    end_id: int,
    level: int,
) -> Batches:
    slices = slice_batches(batches, 0, 2 * SLICE_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    part_id = TaskContext.get().partitionId()
    name = f"tokens-{part_id:06d}-{uuid.uuid4().hex[:12]}.zst"
    fs, path = FileSystem.from_uri(folder)
    end_token = np.array(end_id, id_type).tobytes()
    doc_ids = []
    n_bytes = 0
    with fs.open_output_stream(
        posixpath.join(path, name), compression=None, buffer_size=SLICE_BYTES
    ) as file:
        writer = SeekableWriter(file, level)
        for batch in chain([first_slice], slices):
            # Copy the ids, because a view would keep the whole batch of texts in memory.
            doc_ids.append(batch["doc_id"].take(np.arange(len(batch))))
            for ids in _encode(batch["text"], *shared.value, id_type):
                writer.add(ids + end_token)
                n_bytes += len(ids) + len(end_token)
        doc_ids = pa.concat_arrays(doc_ids)
        writer.finish(doc_ids.drop_null().to_numpy().astype("<i8").tobytes())
    sizes = {
        "id_bytes": pa.array([id_type.itemsize], pa.int32()),
        "n_docs": [len(doc_ids)],
    }
    doc_id_range = {
        "first_doc": pa.array([pc.min(doc_ids)]),
        "last_doc": pa.array([pc.max(doc_ids)]),
    }
    entry = {
        "part": pa.array([part_id], pa.int32()),
        "name": [name],
        **sizes,
        "n_tokens": [n_bytes // len(end_token)],
    }
    yield pa.record_batch(entry | doc_id_range)


def _encode(
    texts: pa.Array, tokenizer: Tokenizer, cache: dict[str, bytes], id_type: np.dtype
) -> list[bytes]:
    """Return each text's token ids as bytes. Byte-level tokenizers encode distinct pieces, others whole texts."""
    tokenizer.encode_special_tokens = True

    def tokenize(strings: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, id_type).tobytes()
            for start in range(0, len(strings), _PIECES_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                strings[start : start + _PIECES_PER_CALL], False, False
            )
        ]

    if not _uses_default_split_pattern(tokenizer):
        return tokenize(texts.fill_null("").to_pylist())
    pieces = split_independent_pieces(texts)
    distinct_pieces, piece_indices = pieces.distinct()
    strings = distinct_pieces.to_numpy(zero_copy_only=False)
    encoded = list(map(cache.get, strings))
    cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
    for idx, ids in zip(cache_misses, tokenize(strings[cache_misses].tolist())):
        encoded[idx] = ids
        if (
            len(cache) < _MAX_CACHED_PIECES
            and len(strings[idx]) <= _MAX_CACHED_PIECE_LENGTH
        ):
            cache[strings[idx]] = ids
    data, offsets = to_utf8_buffer(pa.array(encoded, pa.binary()).take(piece_indices))
    return [ids.tobytes() for ids in np.split(data, offsets[pieces.bounds[1:-1]])]


def _uses_default_split_pattern(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    is_default = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    adds_only_special_tokens = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return is_default and adds_only_special_tokens and tokenizer.normalizer is None


def _read_part(
    folder: str, entry: dict, requested_ids: np.ndarray | None
) -> Iterator[Arrays]:
    """Yield the requested documents from one file in batches of bounded byte size."""
    if requested_ids is not None:
        if entry["first_doc"] is None:
            return
        requested_ids = requested_ids[
            requested_ids.searchsorted(entry["first_doc"]) : requested_ids.searchsorted(
                entry["last_doc"], "right"
            )
        ]
        if not len(requested_ids):
            return
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_file(posixpath.join(path, entry["name"])) as file:
        reader = SeekableReader(
            io.BufferedReader(file, SLICE_BYTES) if requested_ids is None else file
        )
        stored_ids = np.frombuffer(reader.note(), "<i8")
        doc_ids = pa.concat_arrays(
            [
                pa.array(stored_ids),
                pa.nulls(len(reader.sizes) - len(stored_ids), pa.int64()),
            ]
        )
        lengths = reader.sizes // entry["id_bytes"]
        starts = entry["first_token"] + counts_to_offsets(lengths)
        selected = (
            np.arange(len(lengths))
            if requested_ids is None
            else np.flatnonzero(np.isin(stored_ids, requested_ids))
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(reader.sizes[selected]) // SLICE_BYTES))
            + 1
        )
        for indices in filter(len, np.split(selected, split_points)):
            ids = np.frombuffer(
                b"".join(map(reader.frame, indices)), f"<u{entry['id_bytes']}"
            ).astype(np.int32)
            token_lists = pa.ListArray.from_arrays(
                counts_to_offsets(lengths[indices]).astype(np.int32), ids
            )
            yield doc_ids.take(indices), starts[indices], lengths[indices], token_lists
