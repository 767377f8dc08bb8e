"""Token ids of whole documents, cut into pieces that fit a sequence."""

from __future__ import annotations

import array
import functools
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwise.llm.staging import release_memory

#: Words that a Python worker remembers with their ids, in each of two generations.
REMEMBERED_WORDS = 200_000
#: The same for workers that forget them after each task.
FEWER_WORDS = 50_000
#: Token bytes after which a task hands on a batch.
BATCH_BYTES = 8_000_000
ID_BYTES = 4


class WordEncoder:
    """Encodes text word by word for a lower-casing tokenizer that marks word ends with ``</w>``.

    Most words come back again and again, so a distinct one is tokenized once.
    Splitting at ASCII white space gives the same ids as the whole text, and so
    does setting a full stop or comma apart from the letters before it.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Words are in lower case, so one that looks special here need not be so in its text.
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {mark: self._ids([mark.decode()])[0] for mark in (b".", b",")}

    def _ids(self, words: list[str]) -> list[bytes]:
        return [array.array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _ids_of_letters(self, words: list[bytes]) -> Iterable[bytes]:
        """The ids of words of letters, read from one text: each word ends with a token that ends words."""
        [encoded] = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES
        if len(ends) != len(words):  # the tokenizer's letters are others than Python's
            return self._ids([w.decode() for w in words])
        data = ids.tobytes()
        return [data[start:end] for start, end in itertools.pairwise([0, *ends.tolist()])]

    def _learn(self, words: set[bytes]) -> None:
        """Make sure that ``known`` has all these words; what was not used for a generation is forgotten."""
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        missing = {w for w in words if w not in self.known}
        again = {w for w in missing if w in self.older}
        self.known.update((w, self.older[w]) for w in again)
        missing -= again
        marked = {w for w in missing if w[-1:] in self.marks and w[:-1].decode().isalpha()}
        plain = list((missing - marked) | {w[:-1] for w in marked if w[:-1] not in self.known})
        letters = {w for w in plain if w.isalpha() or (not w.isascii() and w.decode().lower().isalpha())}
        words_of_letters = list(letters)
        self.known.update(zip(words_of_letters, self._ids_of_letters(words_of_letters)))
        plain = [w for w in plain if w not in letters]
        self.known.update(zip(plain, self._ids([w.decode() for w in plain])))
        self.known.update((w, self.known[w[:-1]] + self.marks[w[-1:]]) for w in marked)

    def forget(self) -> None:
        """Give back the memory of all words, as the Python worker goes on to other work."""
        self.known, self.older = {}, {}

    def _ids_of_whole(self, text: str) -> bytes:
        """The ids of a text that holds special tokens, each of which has an id of its own."""
        self.tokenizer.encode_special_tokens = False
        [ids] = self._ids([text])
        self.tokenizer.encode_special_tokens = True
        return ids

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        whole = {i: self._ids_of_whole(t) for i, t in enumerate(texts) if t and any(token in t for token in self.special)}
        split = [[] if i in whole else (t or "").encode().lower().split() for i, t in enumerate(texts)]
        self._learn(set(itertools.chain.from_iterable(split)))
        for i, words in enumerate(split):
            yield whole[i] if i in whole else b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, remembered: int) -> WordEncoder:
    """The encoder of this Python worker, which later tasks use again."""
    return WordEncoder(tokenizer_json, remembered)


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int, end_id: int = 0,
                 key: str = "doc_id", text: str = "text", remember: bool = True, with_tokens: bool = True) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut it where it is longer than ``length``.

    Returns one row per piece: the key, ``piece`` from 0, ``start`` (ids of the
    document before it), ``length`` and ``tokens`` (little-endian unsigned
    32-bit ids). A null or empty text gives one piece that holds ``end_id``.
    Repeated rows each give pieces. Other columns are ignored.

    With ``remember``, Python workers keep the tokenizer and the words they know
    for later tasks. This saves a fifth of the time, but holds some 110 MB in each
    worker, which other steps of the same application may need.

    Without ``with_tokens``, the column ``tokens`` is left out. Dropping it from the
    result instead would still carry all ids from the Python workers to Spark.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    keyed = documents.select(F.col(key), F.col(text).alias("text"))
    schema = StructType(keyed.schema.fields[:1]).add("piece", "integer").add("start", "long").add("length", "long")
    if with_tokens:
        schema = schema.add("tokens", "binary")
    end, step = end_id.to_bytes(ID_BYTES, "little"), length * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value, REMEMBERED_WORDS if remember else FEWER_WORDS)
        try:
            yield from cut_batches(encoder, batches)
        finally:
            if not remember:
                encoder.forget()
                word_encoder.cache_clear()
                del encoder
                release_memory()

    def cut_batches(encoder: WordEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, rows, held = [], [], 0
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for i, ids in enumerate(encoder.encode(part.column(1).to_pylist()), at):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), step)):
                        size = min(step, len(ids) - start)
                        row.append(i)
                        place = piece, start // ID_BYTES, size // ID_BYTES
                        rows.append((*place, ids[start:start + size]) if with_tokens else place)
                    held += len(ids)
                if held > BATCH_BYTES:
                    yield piece_batch(batch, row, rows)
                    row, rows, held = [], [], 0
            yield piece_batch(batch, row, rows)

    def piece_batch(batch: pa.RecordBatch, row: list[int], rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()][:len(schema) - 1]
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row, pa.int32())), *map(pa.array, columns, types)], names=schema.names)

    return keyed.mapInArrow(cut, schema)
