"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row key cut spans ids n_tokens n_bytes digest start node result score copy bytes removed"
    " component_id fingerprint sketch host keys verdict rule weight position"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "It's we'RE they'll!'s 12 345, (x)... ½ µ ª ÿ ÀÞ×",
    "cafe\u0301 \u0301x İstanbul ΟΔΟΣ ǅ \u1112\u1161\u11ab ﬁ Å\u212b",
    "no\u00a0break\u2003em\u0085next\x1cunit\x00nul\u200bzero \u00ad",
    "日本語のテキスト。🙂👩‍👩‍👧 Привет",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext <|endoftext|><|endoftext|>",
    "aaaaaaaaa !!!!!!!!!!! hahahahaha ....... oooooooooooooooo",
    "two  spaces\n\n\nlines   \n end ",
]


def generate_prose(rng: random.Random, n_words: int) -> str:
    syllables = "the an re ing ti on é ñ ü st or qu mi lo".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [words[start : start + 11] for start in range(0, n_words, 11)]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def make_document_rows(texts: list) -> list[tuple]:
    """Build ``(doc_id, text)`` rows, then append a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (0, texts[-2]), (None, texts[-1])]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name: str = WORD_BPE) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def find_connected_components(n_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return components
