"""Small test corpora. All texts, names and addresses are synthetic."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Extra input columns whose names collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "row identity fingerprint component_id ids length score verdict digest kinds key count a.b"
).split()

_SYLLABLES = {
    "aa": "ka lo mi nu ra te si vo pa".split(),
    "bb": "str ung schw ich heit ver ök zt".split(),
    "cc": "да ны ко ло сть жи ре".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12 345 !!! ...",
    "\xc9COLE \xe9cole e\u0301cole \u0130stanbul \u039f\u0394\u039f\u03a3 stra\xdfe \ufb01n",
    "no\xa0break\u2003wide\x85next\x1cfile\u200bzero\x00nul \u0301mark \ufeffmark",
    "\u65e5\u672c\u8a9e\u306e\u6587 \U0001f600\U0001f3fd \ud55c\uad6d\uc5b4",
    "it's we'll <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "again " * 3000,
    "unbroken" * 4000,
]


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return (id, text, language) rows with nulls, duplicate texts and rows, and a very long text."""
    rows = [
        (n, generate_text(n, 30 * n + 5, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 12)
    ]
    rows += [
        (100 + n, text, "aa" if n % 2 else None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(-5, rows[20][1], "aa"), (2**62, rows[20][1] + " kalo", "aa")]
    rows += [(200, generate_text(7, 40_000), "aa")]
    return [
        *rows,
        rows[3],
        (4, generate_text(99), "aa"),
        (None, generate_text(98), "aa"),
        (None, rows[1][1], None),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    full_rows = [
        (doc_id, text, lang, None, len(text) if text else None)
        for doc_id, text, lang in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return table


def write_table(folder: Path, name: str, table: pa.Table) -> str:
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_texts(folder: str) -> list[tuple[int | None, str]]:
    """Read (id, text) pairs from the documents table, replacing null text with an empty string."""
    rows = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


def create_text_df(spark, texts: list[str | None]):
    ids = pa.array(range(len(texts)), pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table)


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % num_folds == 0
