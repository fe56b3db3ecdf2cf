"""Documents as one long sequence of token ids, in compressed shards.

Documents are ordered by id, tokenised whole and followed by an end id each.  Every write
task packs its documents into shards of a few million ids (``id_codec``), which a folder
holds as rows of ``part, before, doc_ids, lengths, payload``: ``part`` orders the write
tasks, ``before`` counts the ids of earlier shards of the same task.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import id_codec
from orderlens.llm.text_bytes import give_back_memory, slices
from orderlens.session import new_work_dir

SHARD_IDS = 1 << 22


#: Lower-case letters of common alphabets, which no normal form alters.
_LETTERS = "a-z\u00df-\u00f6\u00f8-\u00ff\u0430-\u045f"
_PLAIN = re.compile(f"[!-~{_LETTERS}]+")


def _cutter(definition: dict) -> re.Pattern | None:
    """How a tokenizer cuts lower-cased words of plain letters and ASCII signs before its merges; None if it may do more than cut."""
    normal, cut = ((definition[key] or {}).get(parts, []) for key, parts in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
    if ([step["type"] for step in normal] not in (["NFC", "Lowercase"], ["NFC", "Replace", "Lowercase"]) or [step["type"] for step in cut] != ["Split", "ByteLevel"]
            or any(step["pattern"] != {"Regex": "\\s+"} for step in normal[1:-1]) or definition["truncation"] or definition["padding"]):
        return None
    split, levels = cut
    pattern = split["pattern"].get("Regex", "\\p").replace("\\p{L}", _LETTERS).replace("\\p{N}", "0-9")
    only_cuts = split["behavior"] == "Removed" and split["invert"] and not levels["add_prefix_space"] and not levels["use_regex"]
    return re.compile(pattern) if only_cuts and "\\p" not in pattern and "(" not in pattern else None


class WordTokenizer:
    """Token ids of texts, for tokenizers that treat white-space-separated words independently.

    Distinct words are tokenised once and remembered; when ``most_words`` are known, further
    ones are tokenised again in each run of texts.  Where the definition only lower-cases plain
    words and cuts them at signs, the merges run once for each distinct piece.
    """

    def __init__(self, definition: str, most_words: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.most_words = most_words
        self.known: dict[str, int] = {}
        self.sizes = np.zeros(0, dtype=np.int32)
        self.pool = np.zeros(0, dtype=np.int32)
        self.pieces: dict[str, bytes] = {}
        parts = json.loads(definition)
        self.cutter = _cutter(parts)
        # Words that may hold an added token are left to the tokenizer as a whole.
        self.added = re.compile("|".join(re.escape(token["content"]) for token in parts["added_tokens"]) or "(?!)", re.IGNORECASE)
        letters = [chr(code) for code in range(128, 0x460) if _PLAIN.fullmatch(chr(code))]
        levels = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.levels = {ord(letter): levels.pre_tokenize_str(letter)[0][0] for letter in letters}

    def _tokenise(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words in the order in which they were tokenised, the number of ids of each, and all ids."""
        pieces, cut, plain, added, merge = self.pieces, self.cutter, _PLAIN.fullmatch, self.added.search, self.tokenizer.model.tokenize
        done: list[str] = []
        others: list[str] = []
        sizes: list[int] = []
        ids: list[bytes] = []
        for word in words:
            lower = word.lower()
            if cut is None or not plain(lower) or added(word):
                others.append(word)
                continue
            size = 0
            for piece in cut.findall(lower):
                found = pieces.get(piece)
                if found is None:
                    found = array("i", [token.id for token in merge(piece if piece.isascii() else piece.translate(self.levels))]).tobytes()
                    if len(pieces) < self.most_words:
                        pieces[piece] = found
                ids.append(found)
                size += len(found)
            done.append(word)
            sizes.append(size // 4)
        for item in self.tokenizer.encode_batch_fast(others, add_special_tokens=False):
            found = array("i", item.ids).tobytes()
            sizes.append(len(found) // 4)
            ids.append(found)
        return done + others, np.array(sizes, dtype=np.int32), np.frombuffer(b"".join(ids), dtype=np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, none of them null, with ``end_id`` after each, and the number of ids per text."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct, known = words.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known
        new, new_sizes, new_ids = self._tokenise([word for word in distinct if word not in known])
        sizes = np.concatenate((self.sizes, new_sizes))
        pool = np.concatenate((self.pool, new_ids))
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        which = np.fromiter(map(known.__getitem__, distinct), dtype=np.int64, count=len(distinct))[words.indices.to_numpy()]
        if len(known) <= self.most_words:
            self.sizes, self.pool = sizes, pool
        else:
            for word in new:
                del known[word]
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        total = np.concatenate(([0], np.cumsum(sizes[which], dtype=np.int64)))
        places = np.repeat(starts[which] - total[:-1], sizes[which])
        places += np.arange(total[-1])
        ids = pool[places]
        del places
        text_ends = total[split.offsets.to_numpy()[1:]]
        return np.insert(ids, text_ends, end_id), np.diff(text_ends, prepend=0) + 1


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, whose known words serve all tasks that write tokens."""
    return WordTokenizer(definition)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, target: str, id_column: str = "doc_id",
                 text_column: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Write the documents as id shards to the new folder ``target``, in ascending id order.

    Null ids come first, equal ids follow the hash of their text, null texts are empty (only
    the end id).  ``tokenizer_file`` is read here and its content sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    id_type = rows.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()),
                           T.StructField("n_ids", T.LongType()), T.StructField("doc_ids", T.ArrayType(id_type)),
                           T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("payload", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        part, before = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            ids = np.concatenate([item[1] for item in held])
            doc_ids = pa.concat_arrays([item[0] for item in held])
            lengths = np.concatenate([item[2] for item in held])
            held.clear()
            give_back_memory()
            columns = [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                       pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                       pa.array([lengths], pa.list_(pa.int64())), pa.array([id_codec.encode(ids)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

        for batch in batches:
            for piece in slices(batch, "text", 1 << 23):
                held.append((piece.column(0), *tokenizer.encode(piece.column(1), end_id)))
                if (count := sum(len(item[1]) for item in held)) >= shard_ids:
                    yield shard()
                    before += count
        if held:
            yield shard()
        give_back_memory()

    packed = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)
    packed.write.parquet(target)


def read_tokens(spark: SparkSession, source: str) -> DataFrame:
    """One row per document of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit values)."""
    shards = spark.read.parquet(source)
    # One row per write task, so these counts are few.
    parts = sorted((row["part"], row["n"]) for row in shards.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    starts, total = {}, 0
    for part, count in parts:
        starts[part] = total
        total += count
    schema = T.StructType([T.StructField("doc_id", shards.schema["doc_ids"].dataType.elementType), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tokens are read once all are written: this worker's words have served.
        _tokenizer.cache_clear()
        give_back_memory()
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, _, doc_ids, lengths, payload = (batch.column(i).slice(row, 1) for i in range(6))
                ids = id_codec.decode(payload[0].as_py())
                sizes = lengths.flatten().to_numpy()
                ends = np.cumsum(sizes)
                first = starts[part[0].as_py()] + before[0].as_py()
                # A list of bytes per document, cut from the shard without copying it per row.
                whole = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32)),
                                                                              pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([doc_ids.flatten(), pa.array(first + ends - sizes), pa.array(sizes), whole],
                                                 names=schema.fieldNames())

    return shards.select("part", "before", "n_ids", "doc_ids", "lengths", "payload").mapInArrow(unpack, schema)


def store_and_summarise(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Write documents as token ids to a fresh folder under the shared one and describe each from what was written:
    ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    target = f"{new_work_dir(docs.sparkSession, 'tokens')}/ids"
    write_tokens(docs, tokenizer_file, end_id, target)
    return read_tokens(docs.sparkSession, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back and return each one's place, length and checksum."""
    return store_and_summarise(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
