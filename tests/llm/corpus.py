"""Small synthetic corpora for testing the text operators."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt".split(),
    "bb": "sch ein ung ge ber keit lich pf tz ü ä zu au ie".split(),
    "cc": "ко ва ни пре ст ло ды же мы ю ща ро те би".split(),
}


def random_words(seed, n_words, lang="aa"):
    """Generate synthetic words. Different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def text(seed, n_words, lang="aa"):
    return " ".join(random_words(seed, n_words, lang))


def split_words(content):
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text, lang, source) tuples; trailing fields are optional."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(df):
    """Add columns that collide with the operators' internal names, plus one with a dotted name."""
    names = "row key doc size kind value group block shard spans Score kept n_words a.b".split()
    return df.withColumns({name: lit("mine") for name in names})


# Nulls in every column, blank and unusual texts, a very long text, and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "aa", "web"),
    (9003, " \t\n\x0b\x0c\r ", "aa", None),
    (9004, "\n lone word  ", None, "web"),
    (9005, "😀 ÀÉ İ ß 中文 \x00 #1 <b>", "aa", "web"),
    (9006, text("long", 30_000), "aa", "web"),
    (9007, text("twice", 60), "aa", "web"),
    (9007, text("twice", 60), "aa", "web"),
    (None, text("nameless", 60), "aa", "web"),
]
