"""Small test corpora. All texts, insults and addresses in these tests are synthetic."""

from random import Random

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "One two  three\nfour",
    "one two three four",
    "É é İ ß ẞ ΟΔΟΣ \u00a0 a\u00a0 b\u2003 \u0085 c\u3000 e\u0301 \u0301 ×. <\u0338",
    "😀😀 日本語のテキスト、句読点。 🇩🇪 x\x00y \x1c \ufeffz",
    "it's we'll I'M 'quoted' don't... 12,345.67 a.b,c!d  \n\n \n  end ",
    "<|endoftext|> a<|startoftext|>b #*$%&|<> &amp;",
    "same line\nsame line\n \n \nsame line \r\nsame line",
    "la " * 400,
    "x" * 70_000,
    "x" * 69_999 + "y",
    " ".join(f"w{i % 9973}" for i in range(30_000)),
]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    """bucket component_id count cut features fold host id ids key language length
    n_words offset others path perplexity piece prediction probability rank raw row score size spans
    source_ids start toxic verdict _salt""".split()
)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark, texts, ids=None):
    """Build a multi-partition documents DataFrame, with IDs from 0 unless ``ids`` is given."""
    rows = [
        (doc_id, text, (None, "en", "de")[i % 3], None, text and len(text) or None)
        for i, (doc_id, text) in enumerate(
            zip(ids or range(len(texts)), texts, strict=True)
        )
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(make_df(spark, rows, schema).repartition(3))


def make_docs_with_invalid_ids(spark):
    """Build documents with a duplicate row, an ID with two texts and a null ID.

    Only 'b' and 'c c' should remain after deduplicating by ID and dropping null IDs.
    """
    return documents(
        spark, ["b", "b", "a", "c c", "lost"], [-1, -1, 2**62, 2**62, None]
    )


def generate_words(seed, count):
    """Generate random words that do not overlap with those of other seeds."""
    rng = Random(seed)
    return [f"{rng.getrandbits(40):x}" for _ in range(count)]


def mutate_words(words, seed, n_changes):
    """Return a copy of ``words`` with ``n_changes`` randomly chosen words replaced."""
    rng, mutated = Random(seed), list(words)
    for pos in rng.sample(range(len(words)), n_changes):
        mutated[pos] = rng.choice(["p", "q"])
    return mutated
