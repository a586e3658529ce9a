"""Data quality checks of indexed questions against each other and against the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import has_question_key, is_set, is_unset
from shelfwright.functions.rules import get_matching_rule_names
from shelfwright.functions.text import has_text, text_digest
from shelfwright.operators.joins import lookup_join
from shelfwright.operators.sequences import consecutive_pairs
from shelfwright.plans.catalog.eligibility import distinct_book_ids, live_tests
from shelfwright.schemas import QUESTION_KEY
from shelfwright.sinks.scratch import materialize

TEST_KEY = ["test_id", "book_id"]
# At most this many question numbers of one test are sorted together.
NUMBERS_PER_BLOCK = 65_536
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def find_incomplete_tests(tests: DataFrame, questions: DataFrame) -> DataFrame:
    """Return tests of indexed books that have `missing` or out-of-range (`surplus`) question numbers."""
    expected_tests = _get_tests_of_indexed_books(tests, questions)
    counts = (
        _get_indexed_question_numbers(tests, questions)
        .groupBy(*TEST_KEY)
        .agg(
            F.count_if("in_range").alias("found"),
            F.count_if(~F.col("in_range")).alias("surplus"),
        )
    )
    return (
        expected_tests.join(counts, TEST_KEY, "left")
        .fillna(0, ["found", "surplus"])
        .withColumn("missing", F.col("question_count") - F.col("found"))
        .where((F.col("missing") > 0) | (F.col("surplus") > 0))
        .select(*TEST_KEY, "question_count", "found", "missing", "surplus")
    )


def find_missing_ranges(tests: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the ranges of question numbers missing from tests of indexed books.

    Ranges are derived from the gaps between adjacent indexed numbers, so the cost scales with the
    number of documents rather than the declared counts, which can be unrealistically large.
    """
    # Zero-based offsets let `question_count` serve as the upper sentinel without overflowing.
    indexed_numbers = _get_indexed_question_numbers(tests, questions).where("in_range")
    sentinels = F.explode(F.array(F.lit(-1), "question_count"))
    offsets = indexed_numbers.select(
        *TEST_KEY, (F.col("question_no") - 1).alias("offset")
    ).unionByName(
        _get_tests_of_indexed_books(tests, questions).select(
            *TEST_KEY, sentinels.alias("offset")
        )
    )
    return (
        consecutive_pairs(
            offsets,
            TEST_KEY,
            F.col("offset"),
            F.expr(f"offset DIV {NUMBERS_PER_BLOCK}"),
        )
        .where(F.col("earlier") + 1 < F.col("later"))
        .select(
            *TEST_KEY,
            (F.col("earlier") + 2).alias("first_no"),
            F.col("later").alias("last_no"),
        )
    )


def _get_tests_of_indexed_books(tests: DataFrame, questions: DataFrame) -> DataFrame:
    return lookup_join(
        live_tests(tests),
        distinct_book_ids(questions),
        "book_id",
        "left_semi",
        spread_by="test_id",
    )


def _get_indexed_question_numbers(tests: DataFrame, questions: DataFrame) -> DataFrame:
    question_keys = questions.select(*QUESTION_KEY).dropna().distinct()
    return lookup_join(
        question_keys, live_tests(tests), TEST_KEY, "inner", spread_by="question_no"
    ).withColumn("in_range", F.col("question_no").between(1, F.col("question_count")))


def find_duplicate_keys(questions: DataFrame) -> DataFrame:
    """Return duplicate question keys with their document IDs and distinct text and label counts.

    The `doc_ids` array grows with the size of the group. If a question can have millions of duplicates,
    use `find_redundant_documents`, which reports them one document per row.
    """
    return (
        _find_duplicate_documents(questions)
        .groupBy(*QUESTION_KEY)
        .agg(
            F.count("*").alias("doc_count"),
            F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
            F.count_distinct("text").alias("text_count"),
            # Labels have low cardinality, and a second distinct count would triple the rows before the shuffle.
            F.size(F.collect_set(F.nullifzero("label_id")))
            .cast("bigint")
            .alias("label_count"),
        )
    )


def find_redundant_documents(questions: DataFrame) -> DataFrame:
    """Return the documents to remove to deduplicate each question, with the ID of the one to keep.

    Labeled documents are preferred, then those with text, then the smallest ID. The `other_text` and
    `other_label` flags mark duplicates whose removal would lose a different text or label.
    """
    duplicates = materialize(_find_duplicate_documents(questions), "copies")
    no_text = ~F.col("has_text")
    sort_key = F.struct(~is_set("label_id"), no_text, "doc_id", "text", "label_id")
    canonical_docs = duplicates.groupBy(*QUESTION_KEY).agg(
        F.min(sort_key).alias("kept")
    )
    return (
        lookup_join(
            duplicates, canonical_docs, QUESTION_KEY, "inner", spread_by="doc_id"
        )
        .where(F.col("doc_id") != F.col("kept.doc_id"))
        .select(
            "doc_id",
            *QUESTION_KEY,
            F.col("kept.doc_id").alias("kept_doc_id"),
            (~no_text & ~F.col("text").eqNullSafe(F.col("kept.text"))).alias(
                "other_text"
            ),
            (is_set("label_id") & (F.col("label_id") != F.col("kept.label_id"))).alias(
                "other_label"
            ),
        )
    )


def _find_duplicate_documents(questions: DataFrame) -> DataFrame:
    """Return documents with a duplicate question key, with a digest of the question text as `text`."""
    digest = text_digest(F.col("question_text")).alias("text")
    keyed_docs = questions.where(has_question_key()).select(
        "doc_id",
        *QUESTION_KEY,
        "label_id",
        digest,
        has_text("question_text").alias("has_text"),
    )
    duplicate_keys = keyed_docs.groupBy(*QUESTION_KEY).count().where(F.col("count") > 1)
    return lookup_join(
        keyed_docs, duplicate_keys, QUESTION_KEY, "left_semi", spread_by="doc_id"
    )


def find_catalog_mismatches(
    questions: DataFrame, books: DataFrame, tests: DataFrame
) -> DataFrame:
    """Return documents whose book, test or subject does not match the catalog, with all their `problems`."""
    book_lookup = books.select("book_id", F.struct("subject_id").alias("book"))
    test_lookup = tests.select(
        "test_id", F.struct("book_id", "is_deleted").alias("test")
    )
    with_book = lookup_join(questions, book_lookup, "book_id", spread_by="doc_id")
    problems = get_matching_rule_names(
        {
            "missing_key": ~has_question_key(),
            "unknown_book": is_set("book_id") & F.col("book").isNull(),
            "unknown_test": F.col("test_id").isNotNull() & F.col("test").isNull(),
            "other_book": _both_set_and_different("test.book_id", "book_id"),
            "deleted_test": F.col("test.is_deleted"),
            "other_subject": is_set("book_id")
            & _both_set_and_different("book.subject_id", "subject_id"),
        }
    )
    return (
        lookup_join(with_book, test_lookup, "test_id", spread_by="doc_id")
        .select("doc_id", "book_id", "test_id", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def _both_set_and_different(left_col: str, right_col: str) -> Column:
    return is_set(left_col) & is_set(right_col) & (F.col(left_col) != F.col(right_col))


def compute_key_repairs(
    questions: DataFrame, books: DataFrame, tests: DataFrame
) -> DataFrame:
    """Backfill missing book and subject IDs from the catalog, returning only the repaired documents.

    A missing book ID is looked up from the document's test, and a missing subject ID from its book.
    """
    book_by_test = tests.where(is_set("book_id")).select(
        "test_id", F.col("book_id").alias("test_book")
    )
    subject_by_book = books.where(is_set("book_id") & is_set("subject_id")).select(
        "book_id", F.col("subject_id").alias("book_subject")
    )
    documents = questions.where(is_unset("book_id") | is_unset("subject_id"))
    for target_col, lookup_df, join_key, lookup_col in (
        ("book_id", book_by_test, "test_id", "test_book"),
        ("subject_id", subject_by_book, "book_id", "book_subject"),
    ):
        documents = (
            lookup_join(documents, lookup_df, join_key, spread_by="doc_id")
            .withColumn(lookup_col, F.when(is_unset(target_col), F.col(lookup_col)))
            .withColumn(target_col, F.coalesce(lookup_col, target_col))
        )
    repaired_cols = get_matching_rule_names(
        {
            "book_id": F.col("test_book").isNotNull(),
            "subject_id": F.col("book_subject").isNotNull(),
        }
    )
    repairs = documents.select(
        "doc_id", "book_id", "subject_id", repaired_cols.alias("repaired")
    )
    return repairs.where(F.size("repaired") > 0)


def estimate_cardinality(questions: DataFrame) -> DataFrame:
    """Return each subject's document count and approximate distinct counts of books, tests and texts."""

    def estimate_distinct(column: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))

    # HLL sketches ignore empty strings, so hash the text to count them.
    text_hash = F.when(F.col("question_text").isNotNull(), F.xxhash64("question_text"))
    return questions.groupBy("subject_id").agg(
        F.count("*").alias("doc_count"),
        estimate_distinct("book_id").alias("approx_books"),
        estimate_distinct("test_id").alias("approx_tests"),
        estimate_distinct(text_hash).alias("approx_texts"),
    )
