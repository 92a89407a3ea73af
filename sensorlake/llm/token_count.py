"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without producing IDs.

The lowest-ranked adjacent pair is merged until no mergeable pair remains. Each merge removes one
symbol, so the token count is the initial number of symbols minus the number of merges.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorlake.llm.arrays import limit_arrow_batch_size, broadcast_with_worker_cache

# Limits for the per-worker token count cache: number of entries and length of a cached word.
_WORD_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_LENGTH = 32

# SentencePiece encodes a space as this character.
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, or 0 if it is null or empty.

    The tokenizer must be a SentencePiece BPE ``.model`` with byte fallback and no user-defined
    symbols, or a byte-level BPE ``.json`` from the ``tokenizers`` library. Counts match those
    libraries' encodings, excluding BOS and EOS tokens. Special token strings count as ordinary
    text for SentencePiece and as a single token for ``tokenizers``. No shuffle is required.
    """
    build_counter = (
        _build_tokenizers_counter
        if tokenizer_path.endswith(".json")
        else _build_sentencepiece_counter
    )
    content = Path(tokenizer_path).read_bytes()
    build_counter(
        content
    )  # Fail fast on an unsupported tokenizer, before any task starts.
    get_counter = broadcast_with_worker_cache(docs.sparkSession, build_counter, content)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_text_tokens = get_counter()
        for texts in batches:
            yield pa.array(
                [count_text_tokens(text.as_py() or "") for text in texts], pa.int64()
            )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("n_tokens", count_tokens("text"))


def count_merges(symbols: list[str], ranks: dict[str, float], sep: str = "") -> int:
    """Apply BPE merges in place, by lowest rank and then leftmost position, and return their count.

    ``ranks`` is keyed by ``left + sep + right``. Each merge replaces its right symbol with "".
    """
    get_rank, end = ranks.get, len(symbols)
    pairs = enumerate(map(sep.join, zip(symbols, symbols[1:])))
    heap = [(ranks[pair], left, pair) for left, pair in pairs if pair in ranks]
    heapify(heap)
    next_index = list(range(1, end + 1))
    prev_index = list(range(-1, end))
    n_merges = 0
    while heap:
        _, left, pair = heappop(heap)
        symbol, right = symbols[left], next_index[left]
        if not symbol or right == end or symbol + sep + symbols[right] != pair:
            continue  # Stale heap entry: one of the symbols changed after the pair was pushed.
        n_merges += 1
        symbol = symbols[left] = symbol + symbols[right]
        symbols[right] = ""
        right = next_index[left] = next_index[right]
        prev_index[right] = left
        if (
            right < end
            and (rank := get_rank(pair := symbol + sep + symbols[right])) is not None
        ):
            heappush(heap, (rank, left, pair))
        left = prev_index[left]
        if (
            left >= 0
            and (rank := get_rank(pair := symbols[left] + sep + symbol)) is not None
        ):
            heappush(heap, (rank, left, pair))
    return n_merges


def _build_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    """Build a SentencePiece-compatible counter that ranks pairs by the merged piece's score."""
    model = SentencePieceProcessor(model_proto=content)
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("the SentencePiece model has no byte fallback")
    ids = list(range(model.get_piece_size()))
    reserved = zip(
        *(check(ids) for check in (model.is_control, model.is_unknown, model.is_byte))
    )
    pieces = zip(model.id_to_piece(ids), model.get_score(ids), reserved)
    ranks = {piece: -score for piece, score, flags in pieces if not any(flags)}
    vocab = frozenset(ranks) | {""}
    # Tokenize each word independently, unless the vocabulary has pieces that cross word boundaries.
    spans_words = any(_SPACE in piece.lstrip(_SPACE) for piece in ranks)
    split_words = re.compile(
        "(?s).+" if spans_words else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+"
    ).findall

    def count_word_tokens(word: str) -> int:
        symbols = list(word)
        count = len(word) - count_merges(symbols, ranks)
        if vocab.issuperset(symbols):
            return count
        return count + sum(
            len(symbol.encode()) - 1 for symbol in symbols if symbol not in vocab
        )

    sum_token_counts = _TokenCountCache(count_word_tokens).total
    return lambda text: sum_token_counts(split_words(model.normalize(text)))


def _build_tokenizers_counter(content: bytes) -> Callable[[str], int]:
    """Build a ``tokenizers``-compatible counter that ranks pairs by merge list position."""
    config = json.loads(content)
    tokenizer = Tokenizer.from_buffer(content)
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the tokenizer is no byte-level BPE")
    merges = (
        pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]
    )
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    single_token_words = model["vocab"] if model.get("ignore_merges") else ()
    word_suffix = model.get("end_of_word_suffix") or ""
    added_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    split_on_added_tokens = re.compile(
        "|".join(map(re.escape, added_tokens)) or "(?!)"
    ).split
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def count_word_tokens(word: str) -> int:
        symbols = [*word[:-1], word[-1] + word_suffix]
        return (
            1
            if word in single_token_words
            else len(word) - count_merges(symbols, ranks, " ")
        )

    sum_token_counts = _TokenCountCache(count_word_tokens).total

    def count_text_tokens(text: str) -> int:
        parts = split_on_added_tokens(text)
        words = (word for part in parts for word, _ in pre_tokenize(normalize(part)))
        return len(parts) - 1 + sum_token_counts(words)

    return count_text_tokens


class _TokenCountCache(dict):
    """A bounded cache of per-word token counts that avoids re-tokenizing frequent words."""

    def __init__(self, count_word_tokens: Callable[[str], int]):
        self._count_word = count_word_tokens

    def __missing__(self, word: str) -> int:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        count = self._count_word(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def total(self, words: Iterable[str]) -> int:
        return sum(map(self.__getitem__, words))
