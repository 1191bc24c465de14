"""Small synthetic corpora for the tests."""

import random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "text_hash",
    "row",
    "node",
    "fingerprint",
    "start",
    "group",
    "count",
    "ids",
    "score",
    "threshold",
    "tokens",
    "probability",
    "_salt",
    "_word",
    "a.b",
]


def generate_text(seed, n_words, vocab_size=400):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "su", "ta", "ñe", "vo", "Zu", "pe"]
    word_ids = [rng.randrange(vocab_size) for _ in range(n_words)]
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, exact and near duplicates, duplicate IDs and long text."""
    base_text = generate_text(1, 300)
    passage = generate_text(2, 70)
    long_text = generate_text(3, 30_000)
    edited_words = base_text.split(" ")
    edited_words[150] = "edited"
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "ONE"),
        (6, "two words here"),
        (10, base_text),
        (10, base_text),
        (7, base_text),
        (11, " ".join(edited_words)),
        (12, base_text.replace(" ", " \n", 40)),
        (13, f"{generate_text(4, 30)} {passage} {generate_text(5, 30)}"),
        (13, f"{generate_text(6, 9)} {passage}"),
        (-14, f"{passage}\n{passage}"),
        (None, f"{generate_text(7, 60)} {passage}"),
        (None, generate_text(8, 60)),
        (15, generate_text(8, 60)),
        (16, "ha " * 21),
        (17, "a" * 3000),
        (18, "b" + "a" * 2000),
        (19, "漢字かな🙂" * 200),
        (20, "🙂" + "漢字かな🙂" * 150 + "\x00\x00"),
        (21, long_text),
        (2**62, f"{long_text[:100_000]} it's <|endoftext|>  {long_text[100_000:]}"),
    ]


def create_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame with the corpus schema; every third row has a null language and source."""
    records = [
        (
            doc_id,
            text,
            *[(None, None), ("en", "web"), ("fr", "books")][index % 3],
            len(text or ""),
        )
        for index, (doc_id, text) in enumerate(rows)
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)
