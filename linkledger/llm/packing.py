"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised and cut where they lie. Each task packs its pieces by
best fit; nearly full bins are final. Underfull bins go on as items of the next
round, dealt among fewer groups of bounded size, until one group is left or
another round would not pay. Only lengths and positions move between tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from linkledger.llm.storage import kept
from linkledger.llm.tokens import slices, text_column
from linkledger.sources.tables import read_table

COLUMNS = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
           "bin long, offset long, fill long")
NAMES = [c.split()[0] for c in COLUMNS.split(", ")]
GROUP_ITEMS = 200_000     # underfull bins packed together in one group of a later round
CACHED_WORDS = 250_000    # tokenised words that a worker remembers; twice as many at most
TEXT_BYTES = 4 << 20      # of texts tokenised together
# Latin, Greek and Cyrillic letters with a single small form that no mark merges with.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԯ"
NOTHING = pa.scalar(b"", pa.large_binary())


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: largest first, each into the fullest bin that
    still has room, else into a new one."""
    out = np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, 0       # bit r of rooms: some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        above = rooms >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, bins = capacity, bins, bins + 1
        out[i] = bin_
        with_room[room - size].append(bin_)
        rooms |= 1 << (room - size)
    return out


def repack(columns: dict[str, np.ndarray], capacity: int, level: int) -> dict[str, np.ndarray]:
    """Pack existing bins, each as one item, and place their pieces anew."""
    order = np.lexsort([columns[c] for c in ("offset", "bin", "start", "doc_id")])
    columns = {k: v[order] for k, v in columns.items()}
    _, first, item = np.unique(columns["bin"], return_index=True, return_inverse=True)
    fill = columns["fill"][first]
    target = best_fit(fill, capacity)
    by_bin = np.argsort(target, kind="stable")
    before = np.cumsum(fill[by_bin]) - fill[by_bin]
    starts = np.searchsorted(target[by_bin], target[by_bin], "left")
    base = np.empty(len(fill), np.int64)
    base[by_bin] = before - before[starts]
    number = (level << 56) + (TaskContext.get().partitionId() << 32) if TaskContext.get() else level << 56
    return columns | {"bin": number + target[item], "offset": columns["offset"] + base[item],
                      "fill": np.bincount(target, fill).astype(np.int64)[target][item]}


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    kinds = [pa.int32() if n == "piece" else pa.int64() for n in NAMES]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[n], k, mask=columns["no_id"] if n == "doc_id" and "no_id" in columns else None)
         for n, k in zip(NAMES, kinds)], NAMES)


class _WordTokens:
    """Token ids of texts, word by word.

    The tokenizer drops white space and case and never joins characters across
    spaces or between a letter and the punctuation after it, so a text's ids are
    those of its words in order. Texts are split, and their ids put together, as
    Arrow columns; only distinct words are looked up. A word is encoded once while
    remembered; when ``CACHED_WORDS`` are, those not used since the last time are
    forgotten.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.encode = tokenizer.encode_batch_fast
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)    # tokens that end a word
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words, those of letters alone many in one text. Each has a closing
        token at least, so as many of them as words show where each word ends."""
        apart = [word for word in words if not word.isalpha()]
        words = [word for word in words if word.isalpha()]
        groups = [words[i:i + 100] for i in range(0, len(words), 100)]
        for i in range(0, len(groups), 100):
            part = groups[i:i + 100]
            for group, code in zip(part, self.encode([" ".join(g) for g in part], add_special_tokens=False)):
                ids = np.array(code.ids, "<u4")
                ends = (4 * np.flatnonzero(self.closing[ids]) + 4).tolist()
                if len(ends) == len(group):
                    data = ids.tobytes()
                    self.known.update(zip(group, map(data.__getitem__, map(slice, [0] + ends, ends))))
                else:
                    apart += group
        for i in range(0, len(apart), 10_000):
            part = apart[i:i + 10_000]
            for word, code in zip(part, self.encode(part, add_special_tokens=False)):
                self.known[word] = np.array(code.ids, "<u4").tobytes()

    def _codes(self, words: list[str]) -> pa.Array:
        """The ids of each word, as bytes."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = []
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        self._learn(new)
        return pa.array([self.known[word] for word in words], pa.large_binary())

    def __call__(self, texts: list[str] | list[bytes]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.values.dictionary_encode()
        stems, marks = _parts(words.dictionary)
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        codes = self._codes(parts.dictionary.to_pylist()).take(parts.indices)
        codes = pc.binary_join_element_wise(codes[:len(stems)], codes[len(stems):], NOTHING)
        # The ids of all words in order lie in one buffer, those of a text next to each other.
        _, offsets, data = codes.take(words.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()].tolist()
        return [data[start:end].to_pybytes() if end > start else b"" for start, end in zip(ends, ends[1:])]


def _parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words without the capitals and closing punctuation that their place in the
    sentence gave them, and that punctuation: together they have the same ids.
    Words of anything but plain letters stay whole."""
    parts = pc.extract_regex(words, f"^(?P<stem>[{LETTERS}'-]*[{LETTERS}])(?P<marks>[[:punct:]]*)$")
    return (pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "stem")), words),
            pc.struct_field(parts, "marks").fill_null(""))


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_json: str) -> _WordTokens:
    """The tokenizer of this worker process, which keeps its words between tasks."""
    return _WordTokens(tokenizer_json)


def _tokenised(tokenizer_json, capacity: int, end_id: int):
    """Cut the documents of a partition into pieces and pack them."""
    def run(batches: Iterator[pa.RecordBatch]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens, end = _word_tokens(tokenizer_json.value), np.array([end_id], "<u4").tobytes()
        rows, no_id = [], []
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), text_column(batch.column(1))
            for first, last in slices(texts, TEXT_BYTES):
                for doc, data in zip(ids[first:last], tokens(texts[first:last].to_pylist())):
                    data += end
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[start:start + 4 * capacity]
                        rows.append((doc or 0, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                        no_id.append(doc is None)
        if rows:
            columns = dict(zip(NAMES, np.array(rows, np.int64).T)) | {"no_id": np.array(no_id)}
            columns |= {"bin": np.arange(len(rows)), "offset": np.zeros(len(rows), np.int64),
                        "fill": columns["length"]}
            yield _batch(repack(columns, capacity, 0))
    return run


def _merged(capacity: int, level: int):
    def run(batches: Iterator[pa.RecordBatch]):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            columns = {n: table.column(n).fill_null(0).to_numpy() for n in NAMES}
            columns["no_id"] = table.column("doc_id").is_null().to_numpy()
            yield _batch(repack(columns, capacity, level))
    return run


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
         nearly_full: float = 0.995, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best
    fit finds.

    A document is its token ids followed by ``end_id``; null and empty texts
    are that end alone. Only documents longer than a sequence are cut, into
    pieces of ``capacity`` tokens and a rest. Returns one row per piece with
    its place: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. Repeated rows are packed as often as they occur, null ids too.
    Other columns are ignored; no documents give no rows.

    ``tokenizer_path`` is a word-level BPE file of the ``tokenizers`` library
    that drops white space; it is read once and sent to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    packed = kept(texts.mapInArrow(_tokenised(tokenizer, capacity, end_id), COLUMNS), "bins")
    full = F.col("fill") >= int(nearly_full * capacity)
    final, level, before, groups = packed.filter(full), 1, float("inf"), None
    while True:
        underfull = packed.filter(~full)
        open_bins = underfull.select("bin").distinct().count()
        if groups == 1 or open_bins == 0 or open_bins > 0.95 * before:
            break
        before, groups = open_bins, -(-open_bins // GROUP_ITEMS)
        underfull = underfull.repartition(groups, "bin") if groups > 1 else underfull.repartition(1)
        packed = kept(underfull.mapInArrow(_merged(capacity, level), COLUMNS), "bins")
        final, level = final.union(packed.filter(full)), level + 1
    final = final.union(underfull)
    return final.select("doc_id", "piece", "start", "length", "ids_crc32",
                        F.col("bin").alias("sequence_id"), "offset")


def packing_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table with the word-level tokenizer in
    ``tokenizer_dir`` (by default the folder named by ``TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"))
