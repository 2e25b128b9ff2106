"""Run the corpus operators with production settings on a directory of ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.corpus import read_table
from nightledger.llm.decontamination import compute_benchmark_overlap
from nightledger.llm.encoding import tokenizer_path
from nightledger.llm.html_extraction import extract_main_text
from nightledger.llm.jaccard_join import find_jaccard_groups
from nightledger.llm.kneser_ney import LanguageModel
from nightledger.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from nightledger.llm.quality import evaluate_quality
from nightledger.llm.substring_dedup import remove_passages, find_duplicate_passages
from nightledger.llm.token_counts import count_by_fields
from nightledger.llm.token_store import TokenStore
from nightledger.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from nightledger.llm.url_filter import ALLOW, BLOCK, classify_urls
from nightledger.storage.scratch import new_scratch_location

# Host, path and verdict of each URL rule.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Hold out 20% of the documents from training to evaluate the classifier.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"
SEQUENCE_TOKENS = 2048
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule; unmatched pages are allowed."""
    values = ", ".join(map(str, URL_RULES))
    rules = spark.sql(f"VALUES {values} AS rules(host, path, verdict)")
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled ``docs``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.fit(docs, labels.where(f"NOT {HELD_OUT}"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    prediction_expr = f"int(score >= {TOXICITY_THRESHOLD}) AS predicted"
    scores = toxicity_model(docs, data_dir).scores(docs)
    return scores.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", prediction_expr
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using heuristics and a language model trained on the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, LanguageModel.train(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group, linking pairs with at least 75% shingle Jaccard similarity."""
    return find_jaccard_groups(read_table(spark, data_dir, "documents"))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur in earlier documents, and report those source documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_passages(docs, find_duplicate_passages(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences; return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, tokenizer_path(SEQUENCE_TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    with_checksums = pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return assign_pieces_to_sequences(with_checksums, SEQUENCE_TOKENS)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in the scratch directory, and read each back by key."""
    docs = read_table(spark, data_dir, "documents")
    location = new_scratch_location(spark, "tokens")
    TokenStore.write(docs, location, tokenizer_path(STORE_TOKENIZER), STORE_END_ID)
    stored = TokenStore.open(spark, location).read(docs)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, in total and per line."""
    docs = read_table(spark, data_dir, "documents")
    return count_by_fields(
        docs, r"split(text, '\n')", "\n", tokenizer_path(SEQUENCE_TOKENIZER)
    )
