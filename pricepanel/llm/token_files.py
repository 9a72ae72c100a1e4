"""Token-id files: every document's ids, in ascending document order, Simple-8b coded.

A file holds blocks of up to ``BLOCK_IDS`` ids, then an index with the number
of words of every block and the id, token count and position of every
document, so a reader decodes whole blocks at once and finds any document. A
data set is several files; each knows how many ids stand in the files before it.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import simple8b
from pricepanel.session import new_work_dir, ship_package

END_ID = 0
BLOCK_IDS = 1 << 16
MAGIC = b"IDS8b\0\0\1"
TAIL = struct.Struct("<QQ8s")

# Ids of words already seen are kept per Python worker, up to this many words.
MAX_REMEMBERED = 600_000

# The split rule for which ids of space-led words can be looked up one by one.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
WORD_START = re.compile(r" (?=\S)")
MARKS = string.punctuation.replace("'", "")


# Byte-level vocabularies write every byte as one visible character: bytes that
# are visible Latin-1 characters as themselves, the others as those from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
VISIBLE_BYTES = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
SPACE = " ".translate(VISIBLE_BYTES)


class WordIds(dict):
    """Ids of words that follow a space, looked up by word and learnt when first asked for.

    The tokenizer's split rule keeps a word of letters whole, parts it from
    the punctuation after it, and makes a lone line break between two words a
    token of its own. So such a word goes straight to the tokenizer's model,
    once however it is punctuated; any other goes through all its steps. A key
    that starts with a line break is a word that follows that instead.

    When half of the words that may be kept are new, the older half goes, except
    for words asked for since then. So memory is bounded and common words stay.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.always = {"": b"", "\n": whole_ids(tokenizer, "\n")}
        self.marks = dict(self.always)
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        before, _, after = word.rpartition("\n")
        if before and after and not before[-1].isspace() and not after[0].isspace():
            # Hardly any such pair comes again, so only its parts are kept.
            return self[before] + self["\n" + after]
        found = self.older.pop(word, None)
        if found is None:
            found = self._learn(word)
        if len(self) + len(self.marks) >= MAX_REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
            self.marks = dict(self.always)
        self[word] = found
        return found

    def _learn(self, word: str) -> bytes:
        lead, space = ("\n", "") if word[0] == "\n" else ("", SPACE)
        letters = word[len(lead) :].rstrip(MARKS)
        # Later characters are left out: Unicode versions differ in which are letters.
        if not letters.isalpha() or max(letters) > "\u07ff":
            return whole_ids(self.tokenizer, word if lead else " " + word)
        marks = word[len(lead) + len(letters) :]
        if marks:
            if marks not in self.marks:
                self.marks[marks] = whole_ids(self.tokenizer, marks)
            # Taken first, since looking up the letters may start a new half.
            after = self.marks[marks]
            return self[lead + letters] + after
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(VISIBLE_BYTES)
        return self.marks[lead] + array("I", [t.id for t in self.tokenize(space + letters)]).tobytes()


def whole_ids(tokenizer, text: str) -> bytes:
    """Ids of a text by all steps of the tokenizer."""
    (found,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return array("I", found.ids).tobytes()


class Encoder:
    """A tokenizer that remembers the ids of words.

    Byte-level tokenizers never join a word to what stands before its leading
    space, so a text's ids are those of its space-led words in a row. Other
    tokenizers, and texts that hold an added token's string, are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        splitter = spec.get("pre_tokenizer") or {}
        self.by_word = (
            all(splitter.get(k) == v for k, v in BYTE_LEVEL.items())
            and not spec.get("normalizer")
            and not spec.get("truncation")
            and not spec.get("padding")
        )
        self.added = [token["content"] for token in spec.get("added_tokens", [])]
        self.words = WordIds(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not self.by_word or any(token in text for token in self.added):
            return whole_ids(self.tokenizer, text)
        first, *rest = WORD_START.split(text)
        return whole_ids(self.tokenizer, first) + b"".join(map(self.words.__getitem__, rest))


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer, made once."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def write_file(path: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write one file; returns its numbers of documents and ids."""
    system, name = fs.FileSystem.from_uri(path)
    doc_ids, missing, lengths, words = [], [], [], []
    waiting, held = [], 0

    with system.open_output_stream(name) as out:

        def put(ids: np.ndarray) -> None:
            block = simple8b.encode(ids)
            words.append(len(block))
            out.write(block.astype("<u8").tobytes())

        out.write(MAGIC)
        for doc_id, data in documents:
            doc_ids.append(doc_id or 0)
            missing.append(doc_id is None)
            lengths.append(len(data) // 4)
            waiting.append(data)
            held += len(data)
            if held >= 4 * BLOCK_IDS:
                ids = np.frombuffer(b"".join(waiting), dtype="<u4")
                whole = len(ids) // BLOCK_IDS * BLOCK_IDS
                for at in range(0, whole, BLOCK_IDS):
                    put(ids[at : at + BLOCK_IDS])
                waiting = [ids[whole:].tobytes()]
                held = len(waiting[0])
        if held:
            put(np.frombuffer(b"".join(waiting), dtype="<u4"))
        out.write(np.array(words, dtype="<u4").tobytes())
        out.write(np.array(doc_ids, dtype="<i8").tobytes())
        out.write(np.array(missing, dtype="u1").tobytes())
        out.write(np.array(lengths, dtype="<u8").tobytes())
        out.write(TAIL.pack(len(words), len(doc_ids), MAGIC))
    return len(doc_ids), sum(lengths)


def read_file(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Every document of a file: its id, its position among the file's ids, and its ids."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as source:
        size = source.size()
        n_blocks, n_docs, magic = TAIL.unpack(source.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a complete token-id file")
        index_bytes = 4 * n_blocks + 17 * n_docs
        index = source.read_at(index_bytes, size - TAIL.size - index_bytes)
        words = np.frombuffer(index, "<u4", n_blocks)
        doc_ids = np.frombuffer(index, "<i8", n_docs, 4 * n_blocks)
        missing = np.frombuffer(index, "u1", n_docs, 4 * n_blocks + 8 * n_docs)
        lengths = np.frombuffer(index, "<u8", n_docs, 4 * n_blocks + 9 * n_docs).astype(np.int64)
        left = int(lengths.sum())
        at, block, start = len(MAGIC), 0, 0
        ready = np.zeros(0, dtype="<u4")
        for doc_id, null, length in zip(doc_ids.tolist(), missing.tolist(), lengths.tolist()):
            parts = [ready]
            have = len(ready)
            while have < length:
                data = np.frombuffer(source.read_at(8 * int(words[block]), at), "<u8")
                at += 8 * int(words[block])
                ids = simple8b.decode(data, min(BLOCK_IDS, left)).astype("<u4")
                left -= len(ids)
                have += len(ids)
                block += 1
                parts.append(ids)
            ready = np.concatenate(parts) if len(parts) > 1 else ready
            yield None if null else doc_id, start, ready[:length]
            ready = ready[length:]
            start += length


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, stored_order: bool = False
) -> list[dict]:
    """Encode every document and write the files; returns one entry per file, in order.

    Documents are range-partitioned by id and sorted, so one task writes one
    run of ids. A task that Spark repeats writes a new file; only files of
    tasks that finished are listed in ``files.json``. A null text is empty and
    still gets its end id; null ids come first; rows of one id go by text.
    With ``stored_order``, rows stay as the Parquet files behind ``docs`` hold them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        end = np.array([END_ID], dtype="<u4").tobytes()
        documents = (
            (doc_id.as_py(), encode(text.as_py() or "") + end)
            for batch in batches
            for doc_id, text in zip(batch.column(0), batch.column(1))
        )
        first = next(documents, None)
        if first is None:
            return
        path = f"{folder}/ids-{uuid.uuid4().hex}.ids8b"
        n_docs, n_ids = write_file(path, _with_first(first, documents))
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "part": TaskContext.get().partitionId(), "n_docs": n_docs, "n_ids": n_ids}], schema
        )

    schema = pa.schema(
        [("path", pa.string()), ("part", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]
    )
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name, recursive=True)
    place = {"file": "_metadata.file_path", "row": "_metadata.row_index"} if stored_order else {}
    keys = list(place) or ["doc_id"]
    rows = (
        docs.select(F.col("doc_id").cast("long"), "text", *[F.col(c).alias(k) for k, c in place.items()])
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys, "text")
        .select("doc_id", "text")
        .mapInArrow(run, "path string, part long, n_docs long, n_ids long")
        .collect()
    )
    files, start = [], 0
    for row in sorted(rows, key=lambda r: r["part"]):
        files.append({**row.asDict(), "start": start})
        start += row["n_ids"]
    with system.open_output_stream(f"{name}/files.json") as out:
        out.write(json.dumps(files).encode())
    return files


def _with_first(first, rest):
    yield first
    yield from rest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers, the end id included)."""
    ship_package(spark)
    system, name = fs.FileSystem.from_uri(folder)
    with system.open_input_stream(f"{name}/files.json") as source:
        files = [(f["path"], f["start"]) for f in json.loads(source.read())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, held = [], 0
                for doc_id, start, ids in read_file(path):
                    rows.append((doc_id, before + start, len(ids), ids.tobytes()))
                    held += len(ids)
                    if held >= 1 << 21:
                        yield as_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    listed = spark.createDataFrame(files, "path string, start long")
    return listed.repartition(max(1, len(files))).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_digests(docs: DataFrame, tokenizer_path: str, stored_order: bool = False) -> DataFrame:
    """Write ``docs`` as token files below the checkpoint folder and digest what they hold."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-ids")
    write_token_files(docs, folder, tokenizer_path, stored_order)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
