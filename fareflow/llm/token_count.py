"""Token counts by byte-pair merging, without producing token ids.

A word starts as one symbol per byte, linked to its neighbours.  A heap holds the
adjacent pairs that can merge; the pair of lowest rank, leftmost first, merges until
none is left.  The count is the number of symbols at the start less the merges.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
#: Chunks, and words, whose counts a worker remembers; beyond it the memory starts afresh.
REMEMBERED = 600_000
#: Control characters that ``str.split`` takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class TokenCounter(dict):
    """Counts of white-space-free chunks, filled as they are first met.

    Reads the JSON form of a word-level byte BPE: white space is dropped, text is
    composed (NFC) and lower-cased, and a word's last symbol carries an end mark.
    """

    def __init__(self, definition: dict):
        super().__init__()
        model = definition["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        letters = _byte_letters()
        self._symbols = [vocabulary[letter] for letter in letters]
        self._last_symbols = [vocabulary[letter + end] for letter in letters]
        self._ranks = {vocabulary[a] << 32 | vocabulary[b]: rank
                       for rank, (a, b) in enumerate(model["merges"])}
        self._merged = [vocabulary[a + b] for a, b in model["merges"]]
        self._words = regex.compile(_split_pattern(definition))
        special = [token["content"] for token in definition["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self._known_words: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null has none."""
        if not text:
            return 0
        chunks = text.split()
        if any(mark in text for mark in SEPARATORS):
            chunks = [chunk for chunk in regex.split(r"\s+", text) if chunk]
        return sum(map(self.__getitem__, chunks))

    def __missing__(self, chunk: str) -> int:
        total, parts = 0, [chunk]
        if "<" in chunk:
            total, parts = len(self._special.findall(chunk)), self._special.split(chunk)
        for part in parts:
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self._words.findall(plain):
                total += self._known_words.get(word) or self._remember(word)
        if len(chunk) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = total
        return total

    def _remember(self, word: str) -> int:
        count = self._merge(word.encode())
        if len(word) <= 64:
            if len(self._known_words) >= REMEMBERED:
                self._known_words.clear()
            self._known_words[word] = count
        return count

    def _merge(self, word: bytes) -> int:
        """Symbols left in a word when no adjacent pair can merge any more."""
        ranks, merged = self._ranks, self._merged
        symbols = [self._symbols[byte] for byte in word]
        symbols[-1] = self._last_symbols[word[-1]]
        count = size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = [ranks.get(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
        heap = [rank * size + left for left, rank in enumerate(pairs) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), size)
            if pairs[left] != rank:
                continue
            right = after[left]
            symbol = symbols[left] = merged[rank]
            pairs[right] = pairs[left] = -1
            right = after[left] = after[right]
            count -= 1
            if right < size:
                before[right] = left
                rank = pairs[left] = ranks.get(symbol << 32 | symbols[right], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * size + left)
            left = before[left]
            if left >= 0:
                rank = pairs[left] = ranks.get(symbols[left] << 32 | symbol, -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * size + left)
        return count


def _split_pattern(definition: dict) -> str:
    return next(step["pattern"]["Regex"] for step in definition["pre_tokenizer"]["pretokenizers"]
                if step["type"] == "Split")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


_loaded: dict[str, TokenCounter] = {}


def load_counter(path: str) -> TokenCounter:
    """The counter for a vocabulary file, read once per process."""
    if path not in _loaded:
        with open(path, encoding="utf-8") as file:
            _loaded[path] = TokenCounter(json.load(file))
    return _loaded[path]


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every whole text.

    ``vocabulary`` is a local file, sent to the executors.  A null or empty text has 0
    bytes and 0 tokens; repeated rows each get a row; other columns are ignored.
    """
    documents.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(SparkFiles.get(name))
        for batch in batches:
            texts = batch.column("text")
            tokens = [counter.count(text.as_py()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.int64())], ["doc_id", "n_tokens"])

    sized = documents.selectExpr("struct(doc_id, coalesce(octet_length(text), 0) as n_bytes) as doc_id",
                                 "text")
    id_type = sized.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(counted, f"doc_id {id_type}, n_tokens bigint").selectExpr(
        "doc_id.doc_id", "cast(doc_id.n_bytes as bigint) as n_bytes", "n_tokens",
        f"n_tokens > {int(limit)} as over_limit")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table, with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)
