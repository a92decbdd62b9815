"""Count tokens without tokenising most of the text.

A vocabulary string that the tokenizer turns into exactly one token needs no merges
when it turns up as a word of a text. Which strings do so is proven once, by encoding
each of them alone. Texts are then cut into the tokenizer's own pre-tokens; those in
the proven set count one, and only the rest is merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

#: The pre-token pattern of the lower-casing word vocabulary.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Marks vocabulary strings that end a word.
WORD_END = "</w>"
#: Characters on which lower-casing and composition give the same in every library:
#: printable ASCII, and Latin letters other than the dotted capital I.
PLAIN = regex.compile(r"[\x21-\x7EÀ-įı-ž]*")
#: Words whose counts a worker remembers.
CACHE_WORDS = 400_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that, standing alone as a pre-token, become one token."""
    plain_bytes = decoders.ByteLevel()
    texts = sorted({plain_bytes.decode([v.removesuffix(WORD_END)]) for v in tokenizer.get_vocab(with_added_tokens=False)})
    alone = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, alone) if len(e.ids) == 1 and regex.fullmatch(PRE_TOKEN, t) and PLAIN.fullmatch(t))


class WordCounts(dict):
    """Token counts of words (UTF-8, no white space), found when first asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__()
        self.tokenizer, self.whole = tokenizer, whole
        self.split = regex.compile(PRE_TOKEN).findall

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        text = word.decode()
        if PLAIN.fullmatch(text):
            parts = self.split(text.lower())
            n = sum(1 if p in self.whole else self.merged(p) for p in parts)
        else:
            n = self.merged(text)
        if len(word) < 100:
            self[word] = n
        return n

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id_col``, n_bytes, n_tokens, over_limit), one for each row of ``docs``.

    ``vocabulary``: path, on the driver, of a tokenizer file whose pre-tokens follow
    ``PRE_TOKEN``. Counts are those of the whole text, without added special tokens;
    the strings of special tokens inside a text count as one token each. Null and
    empty texts have no bytes and no tokens. over_limit: more than ``limit`` tokens.
    Rows that repeat an id or text are all returned; other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
    # Both have the size of the vocabulary file, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(tokenizer)))

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, whole = shared.value
        counts = WordCounts(Tokenizer.from_str(definition), whole)
        for batch in texts:
            out = []
            for text in batch:
                text, extra = text or b"", 0
                if any(s in text for s in special):
                    parts = regex.split(b"|".join(map(regex.escape, special)), text)
                    text, extra = b" ".join(parts), len(parts) - 1
                out.append(sum(map(counts.__getitem__, text.split())) + extra)
            yield pd.Series(out, dtype="int64")

    raw = F.col(text_col).cast("binary")
    counted = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), tokens(raw).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
