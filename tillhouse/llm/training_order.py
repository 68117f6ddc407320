"""Token shards written in the order in which a trainer will read them.

Documents are tokenized, concatenated and split into fixed-length sequences. A keyed Feistel permutation
assigns each sequence a global slot, without a global sort or a lookup table. Each range of slots is one
partition and one file of fixed-size records, so a trainer reads sequentially and can resume at any slot
with a single seek.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import share, sanitized_text, with_arrow_columns
from tillhouse.llm.bpe import BpeTokenizer
from tillhouse.llm.offsets import hash_range_bucket, exclusive_prefix_sum, with_offsets
from tillhouse.llm.permutation import FeistelPermutation
from tillhouse.llm.tables import releasing_shuffles, checkpoint_to_parquet
from tillhouse.sources.files import SharedPath

MANIFEST_FILENAME = "manifest.json"
RECORD_DELIMITER = "END\n"
# Number of document buckets used to compute token offsets. This bounds the table of bucket start offsets.
DOCUMENT_BUCKETS = 1 << 16


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate any slot. Saved as the manifest after all other files are written."""

    sequence_length: int
    shard_sequences: int
    end_of_text: int
    key: int
    total_tokens: int

    @property
    def sequences(self) -> int:
        return -(-self.total_tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def token(self) -> np.dtype:
        return _get_token_dtype(self.end_of_text)

    @property
    def record(self) -> np.dtype:
        """The on-disk dtype of one sequence. Its item size is the record stride."""
        tokens_field = ("tokens", self.token, (self.sequence_length,))
        return np.dtype(
            [
                ("sequence_no", ">i8"),
                ("n_tokens", ">i4"),
                tokens_field,
                ("end", f"S{len(RECORD_DELIMITER)}"),
            ]
        )


def _get_token_dtype(max_token_id: int) -> np.dtype:
    return np.dtype("<u2" if max_token_id < 2**16 else "<u4")


def write_training_order(
    docs: DataFrame,
    folder: str,
    tokenizer: BpeTokenizer,
    *,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    key: int = 0,
    waves: int = 2,
) -> ShardLayout:
    """Write the token shards of ``docs``, a document index and a manifest to a new ``folder``.

    Every row, including duplicates, is a document and ends with an end-of-text token (the last vocabulary ID
    plus 1), which also pads the last sequence. A null or empty text yields only that token, and a long text can
    span multiple sequences. Documents are ordered by a keyed hash of their nullable ``doc_id`` and tokens, so the
    output does not depend on partitioning. Other columns are ignored, and empty input produces no shards.

    Shards are written in up to ``waves`` passes. Each rereads all checkpointed tokens but shuffles only its own.
    """
    spark = docs.sparkSession
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("Sequences, shards and waves need a positive size")
    if SharedPath(spark, folder).names():
        raise FileExistsError(folder)

    tokenized_df = _tokenize_with_offsets(docs, tokenizer, key)
    tokenized_df.drop("tokens").write.parquet(f"{folder}/documents")
    total_tokens = tokenized_df.agg(F.sum("n_tokens")).first()[0] or 0
    layout = ShardLayout(
        sequence_length, shard_sequences, len(tokenizer), key, total_tokens
    )
    shards_per_wave = max(-(-layout.shards // waves), 1)
    for first_shard in range(0, layout.shards, shards_per_wave):
        records = _build_shard_records(
            tokenized_df,
            layout,
            range(first_shard, min(first_shard + shards_per_wave, layout.shards)),
        )
        # The text writer copies bytes unchanged and commits each file exactly once, even if its task is retried.
        writer = (
            records.write.mode("append")
            .partitionBy("shard")
            .option("maxRecordsPerFile", 0)
        )
        with releasing_shuffles(spark):
            writer.text(
                f"{folder}/shards", compression="none", lineSep=RECORD_DELIMITER
            )
    SharedPath(spark, f"{folder}/{MANIFEST_FILENAME}").create_text(
        json.dumps(asdict(layout))
    )
    return layout


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer: BpeTokenizer, key: int
) -> DataFrame:
    """Return each document's packed ``tokens``, token count and ``token_offset`` in the global token stream."""
    shared_tokenizer = share(docs.sparkSession, tokenizer)
    end_of_text = len(tokenizer)
    token_dtype = _get_token_dtype(len(tokenizer))

    def tokenize_batch(texts: pa.Array) -> list:
        token_ids = shared_tokenizer.value.encode(texts)
        counts = token_ids.value_lengths().to_numpy().astype(np.int64)
        stream = np.insert(
            token_ids.flatten().to_numpy().astype(token_dtype),
            np.cumsum(counts),
            end_of_text,
        )
        return [
            [
                doc_tokens.tobytes()
                for doc_tokens in np.split(stream, np.cumsum(counts + 1)[:-1])
            ],
            counts + 1,
        ]

    tokenized_df = with_arrow_columns(
        docs.select("doc_id", "text"),
        sanitized_text(),
        "tokens binary, n_tokens bigint",
        tokenize_batch,
    )
    ranked_df = tokenized_df.drop("text").withColumn(
        "rank", F.xxhash64(F.lit(key), "doc_id", "tokens")
    )
    bucketed_df = ranked_df.withColumn(
        "bucket", hash_range_bucket(F.col("rank"), DOCUMENT_BUCKETS)
    )
    offset_in_bucket = exclusive_prefix_sum(
        F.col("n_tokens"), ["bucket"], ["rank", "doc_id"]
    )
    checkpointed_df = checkpoint_to_parquet(
        bucketed_df.withColumn("nearby", offset_in_bucket).drop("rank"), "tokens"
    )

    bucket_sizes = checkpointed_df.groupBy(F.col("bucket").alias("own")).agg(
        F.sum("n_tokens").alias("size")
    )
    bucket_starts = with_offsets(
        bucket_sizes.withColumn("bucket", F.shiftright("own", 8)),
        [],
        ["own"],
        {"start": F.col("size")},
    )
    bucket_starts = checkpoint_to_parquet(
        bucket_starts.selectExpr("own AS bucket", "start"), "starts"
    )
    joined_df = checkpointed_df.join(F.broadcast(bucket_starts), "bucket")
    return joined_df.selectExpr(
        "doc_id", "start + nearby AS token_offset", "n_tokens", "tokens"
    )


def _build_shard_records(
    tokenized_df: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Build the records for the given shards, with one partition per shard, sorted by slot."""
    seq_len = layout.sequence_length
    token_bytes = layout.token.itemsize
    sequence_range_sql = f"sequence(token_offset DIV {seq_len}, (token_offset + length(tokens) DIV {token_bytes} - 1) DIV {seq_len})"
    segments = tokenized_df.withColumn(
        "sequence_no", F.explode(F.expr(sequence_range_sql))
    ).selectExpr(
        "sequence_no",
        f"greatest(token_offset, sequence_no * {seq_len}) AS start",
        f"substring(tokens, (start - token_offset) * {token_bytes} + 1, ({seq_len} - start % {seq_len}) * {token_bytes}) AS piece",
    )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = FeistelPermutation(layout.sequences, layout.key)(
                batch["sequence_no"].to_numpy()
            )
            shard_ids = (slots // layout.shard_sequences).astype(np.int32)
            assigned_batch = batch.append_column("slot", pa.array(slots)).append_column(
                "shard", pa.array(shard_ids)
            )
            yield assigned_batch.filter(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )

    assigned_df = segments.mapInArrow(
        assign_slots,
        "sequence_no bigint, start bigint, piece binary, slot bigint, shard int",
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("start", F.col("piece").cast("string").alias("piece")))
    )
    sequences = (
        assigned_df.repartitionById(len(shards), "shard")
        .groupBy("shard", "slot", "sequence_no")
        .agg(F.array_join(sorted_segments["piece"], "").cast("binary").alias("tokens"))
    )
    padded_tokens = F.rpad(
        "tokens",
        seq_len * token_bytes,
        F.lit(np.array(layout.end_of_text, layout.token).tobytes()),
    )
    header = F.concat(
        _to_big_endian(F.col("sequence_no"), 8),
        _to_big_endian(F.expr(f"length(tokens) DIV {token_bytes}"), 4),
    )
    return sequences.sortWithinPartitions("shard", "slot").select(
        "shard", F.concat(header, padded_tokens).cast("string")
    )


def _to_big_endian(value: Column, n_bytes: int) -> Column:
    return F.unhex(F.lpad(F.hex(value), 2 * n_bytes, "0"))


def read_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sequences, each with its location, its ``sequence_no`` in the stream and its raw, unpadded ``tokens``."""
    layout = ShardLayout(
        **json.loads(SharedPath(spark, f"{folder}/{MANIFEST_FILENAME}").read_text())
    )
    if layout.shards:
        files = spark.read.format("binaryFile").load(f"{folder}/shards")
    else:
        files = spark.createDataFrame([], "shard int, content binary")
    record_dtype = layout.record

    def build_field_sql(name: str, size_sql: str | None = None) -> str:
        field_dtype, offset = record_dtype.fields[name]
        return f"substring(content, byte_offset + {offset + 1}, {size_sql or field_dtype.itemsize})"

    offsets_sql = f"explode(sequence(0L, length(content) - 1L, {record_dtype.itemsize}L)) AS byte_offset"
    return files.selectExpr("int(shard) AS shard", "content", offsets_sql).selectExpr(
        f"shard * {layout.shard_sequences}L + byte_offset DIV {record_dtype.itemsize} AS slot",
        "shard",
        "byte_offset",
        f"bigint(conv(hex({build_field_sql('sequence_no')}), 16, 10)) AS sequence_no",
        f"int(conv(hex({build_field_sql('n_tokens')}), 16, 10)) AS n_tokens",
        build_field_sql("tokens", f"n_tokens * {layout.token.itemsize}") + " AS tokens",
    )


def iter_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded training sequences from ``start_slot`` on, without Spark. ``folder`` is an absolute path or a URI."""
    filesystem, root = pyarrow.fs.FileSystem.from_uri(folder)
    with filesystem.open_input_stream(f"{root}/{MANIFEST_FILENAME}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    record_dtype = layout.record
    for shard in range(start_slot // layout.shard_sequences, layout.shards):
        entries = filesystem.get_file_info(
            pyarrow.fs.FileSelector(f"{root}/shards/shard={shard}")
        )
        (entry,) = (entry for entry in entries if entry.base_name.startswith("part-"))
        with filesystem.open_input_file(entry.path) as file:
            file.seek(
                min(
                    max(start_slot - shard * layout.shard_sequences, 0)
                    * record_dtype.itemsize,
                    entry.size,
                )
            )
            while content := file.read(record_dtype.itemsize):
                yield np.frombuffer(content, record_dtype)["tokens"][0]
