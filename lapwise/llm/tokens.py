"""Turning documents into token ids with a vocabulary file of the ``tokenizers`` library."""

import os
import string
from array import array
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapwise.llm.batches import pack_row_struct, with_text_columns
from lapwise.llm.text import to_list_array, split_words

ID_BYTES = 4
MAX_CACHED_WORDS = 750_000
MAX_CACHED_WORD_LENGTH = 32
_TEXTS_PER_CALL = 1000
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
# The letters of ASCII and Latin-1, whose lower case and normal form never depend on neighbours.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = f" It's  3.14,\tCafé!\r\n\x0b\x0c(New York) of the 's {_LETTERS}{string.punctuation}\n"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Cut each document's token ids, followed by ``end_id``, into pieces of ``max_length``.

    The ``text`` is replaced by one row per piece with its number ``piece`` (from 0), the ids
    before it (``start``), its ``length`` and its ``ids`` as little-endian unsigned 32-bit
    numbers. Only a last piece is shorter. A null or blank text gives the end id alone, and the
    spelling of a special token inside a text is ordinary text. Executors do not need the file.
    """
    context = docs.sparkSession.sparkContext
    encoder = _Encoder(
        context.broadcast(Path(tokenizer_path).read_bytes()), context.broadcast({})
    )
    end = end_id.to_bytes(ID_BYTES, "little")
    step = max_length * ID_BYTES

    def pieces(texts: pa.Array) -> list[pa.Array]:
        documents = (ids + end for ids in encoder.encode(texts))
        cut = [
            [ids[at : at + step] for at in range(0, len(ids), step)]
            for ids in documents
        ]
        return [pa.array(cut, pa.list_(pa.binary()))]

    tokenized = with_text_columns(docs, pieces, "ids array<binary>")
    carried = pack_row_struct(tokenized, ["text", "piece", "start", "length", "ids"])
    return tokenized.select(carried, F.posexplode("ids").alias("piece", "ids")).select(
        "row.*",
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


class _Encoder:
    """Encodes texts within a task.

    A tokenizer that drops white space and case, and parts letters from punctuation, encodes a word
    the same wherever it stands. Distinct words are then encoded once and remembered. The memory is
    an Arrow table, a fraction of the size of Python objects. It lies in a broadcast dictionary
    because a Python worker keeps its copy of that from one task to the next. Any other tokenizer,
    as told by a probe text, is given whole texts.
    """

    def __init__(self, definition: Broadcast, remembered: Broadcast):
        self._definition = definition
        self._remembered = remembered

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._by_word(texts)
            if self._goes_by_word
            else self._whole(texts.to_pylist())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_word(self) -> bool:
        if self._tokenizer.normalizer is None or self._tokenizer.pre_tokenizer is None:
            return False
        return self._by_word(pa.array([_PROBE_TEXT])) == self._whole([_PROBE_TEXT])

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """How each letter reaches the tokenizer's model."""

        def spelled(letter: str) -> str:
            normal = self._tokenizer.normalizer.normalize_str(letter)
            pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)
            return "".join(piece for piece, _ in pieces)

        return {ord(letter): spelled(letter) for letter in _LETTERS}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]

    def _bare(self, words: list[str]) -> list[bytes]:
        """Words of letters alone go straight to the model, which is three times as fast."""
        tokenize = self._tokenizer.model.tokenize
        found = (tokenize(word.translate(self._spelling)) for word in words)
        return [
            array("I", [token.id for token in tokens]).tobytes() for tokens in found
        ]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        trimmed = pc.ascii_rtrim(words.vocabulary, string.punctuation)
        is_plain = _is_all_letters(trimmed)
        stems = pc.if_else(is_plain, pc.utf8_lower(trimmed), words.vocabulary)
        marks = pc.if_else(is_plain, pc.utf8_ltrim(words.vocabulary, _LETTERS), "")
        parts = self._recall(pa.concat_arrays([stems, marks]))
        ids = pc.binary_join_element_wise(parts[: len(stems)], parts[len(stems) :], b"")
        return pc.binary_join(
            to_list_array(ids.take(words.codes), words.counts()), b""
        ).to_pylist()

    def _recall(self, words: pa.Array) -> pa.Array:
        """The ids of each word, from memory where possible."""
        distinct = words.unique()
        memory = self._remembered.value
        remembered = memory.get("words", _WORD_IDS_SCHEMA.empty_table())
        known = remembered.filter(pc.is_in(remembered["word"], distinct))
        new = self._encode_words(
            distinct.filter(pc.invert(pc.is_in(distinct, known["word"])))
        )
        if len(remembered) < MAX_CACHED_WORDS:
            short = new.filter(
                pc.less_equal(pc.utf8_length(new["word"]), MAX_CACHED_WORD_LENGTH)
            )
            memory["words"] = pa.concat_tables([remembered, short]).combine_chunks()
        found = pa.concat_tables([known, new])
        return found["ids"].take(pc.index_in(words, found["word"])).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Table:
        is_bare = _is_all_letters(words)
        bare, others = (
            words.filter(side).to_pylist() for side in (is_bare, pc.invert(is_bare))
        )
        return pa.table(
            [bare + others, self._bare(bare) + self._whole(others)],
            schema=_WORD_IDS_SCHEMA,
        )


def _is_all_letters(words: pa.Array) -> pa.Array:
    return pc.and_(
        pc.not_equal(words, ""), pc.equal(pc.utf8_ltrim(words, _LETTERS), "")
    )
