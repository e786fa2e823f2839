"""Exact token counts. Texts are tokenized in Arrow UDFs, which return only the counts.

Texts are split into chunks at safe token boundaries and encoded in batches of equal byte size, so
tokenizer memory is independent of the number and length of the texts. Most chunks are frequently
repeated words, so each task caches their token counts and encodes only cache misses.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playlake.llm.arrays import slice_by_size
from playlake.llm.batches import apply_text_udf

ENCODE_BATCH_BYTES = 32 << 10
# A task clears its token count cache once the cached chunks exceed this many bytes.
CACHE_BYTES = 4 << 20

# A single space between two visible characters. Some tokenizers represent a space as U+2581.
_SINGLE_SPACE = r"(?<=[^\s▁])(?= [^\s▁])"
# The end of an ASCII, kana or Han word, followed by a line break or Latin or CJK punctuation.
_WORD_END = r"(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[\n,.;、。，])"
# Ordered from most splits to none. Matched text is dropped, for tokenizers that add a prefix space.
_SPLIT_PATTERNS = (
    f"{_SINGLE_SPACE}|{_WORD_END}",
    _SINGLE_SPACE,
    f"{_SINGLE_SPACE} ",
    "(?!)",
)
# Covers every kind of split point, next to characters that tokenizers tend to merge across it.
_PROBE_TEXT = "It's 1,024.5 km;  we don't\n\n go. E.g. (x), 'y' "
_PROBE_TEXT += "é́ z\r\n \t日本語、です。中文，a.b\nend "

TokenCountFunction = Callable[[list[str]], list[int]]


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    tokenizer_dir: str | None = None,
    remember: int = CACHE_BYTES,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each text, replacing any columns with those names.

    `tokenizer` is a tokenizers `.json` or sentencepiece `.model` file in `tokenizer_dir` (default:
    TOKENIZER_DIR) on the submitting machine. No special tokens, truncation or padding are applied.
    Rows are counted independently, and null text is treated as empty. A span with no safe split
    point is encoded whole, regardless of length. Empty input returns an empty DataFrame.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{tokenizer} is none of {', '.join(_LOADERS)}")
    loader = _LOADERS[path.suffix]
    model = path.read_bytes()
    counter = _TokenCounter(
        loader, model, _find_safe_split_pattern(loader(model)), remember
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": apply_text_udf(counter.count, pa.int64())}
    )


def _load_json(model: bytes) -> TokenCountFunction:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = tokenizer.encode_batch_fast
    return lambda texts: list(map(len, encode(texts, add_special_tokens=False)))


def _load_sentencepiece(model: bytes) -> TokenCountFunction:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}


@dataclass(frozen=True)
class _TokenCounter:
    load: Callable[[bytes], TokenCountFunction]
    model: bytes
    cuts: re.Pattern
    remember: int

    def count(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = self.load(self.model)
        cache: dict[str, int] = {}
        cached_bytes = 0
        for batch in batches:
            if cached_bytes > self.remember:
                cache, cached_bytes = {}, 0
            split_texts = [self.cuts.split(text) for text in batch.to_pylist()]
            uncached = list(set().union(*split_texts).difference(cache))
            sizes = [len(chunk.encode()) for chunk in uncached]
            for batch_slice in slice_by_size(sizes, ENCODE_BATCH_BYTES):
                cache.update(
                    zip(uncached[batch_slice], count_fn(uncached[batch_slice]))
                )
            cached_bytes += sum(sizes)
            yield pa.array(
                [sum(map(cache.get, chunks)) for chunks in split_texts], pa.int64()
            )


def _find_safe_split_pattern(count_fn: TokenCountFunction) -> re.Pattern:
    """Return the first pattern for which every split preserves the probe text's token count."""
    (expected,) = count_fn([_PROBE_TEXT])

    def is_safe(match: re.Match) -> bool:
        return (
            sum(count_fn([_PROBE_TEXT[: match.start()], _PROBE_TEXT[match.end() :]]))
            == expected
        )

    patterns = map(re.compile, _SPLIT_PATTERNS)
    return next(
        pattern
        for pattern in patterns
        if all(map(is_safe, pattern.finditer(_PROBE_TEXT)))
    )
