"""All stages in order on a small corpus, and every text operator on tables without rows.
The documents, insults included, are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedwatch.llm import bpe, chat, exactdedup, language, queries, simhash, tokencount

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
PASSAGE = "how many rivers cross the old border between the two northern provinces before they reach the sea"


@pytest.fixture
def corpus(spark, tmp_path):
    """A folder of tables, and what each document is."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ta", "re", "no", "li", "su", "mo", "ki"]) for _ in range(rng.randrange(1, 4)))
    kinds, texts = {}, {}
    for i in range(400):
        kinds[i], texts[i] = "clean", [word() for _ in range(80)]
        if i % 4 == 0:
            kinds[i] = "toxic"
            for _ in range(3):
                texts[i].insert(rng.randrange(80), "grimbozzle")
    for i in (1, 2, 3):
        kinds[1000 + i], texts[1000 + i] = "copy", texts[i]
        kinds[2000 + i], texts[2000 + i] = "near", ["", *texts[i]]  # another white space
        kinds[3000 + i], texts[3000 + i] = "leak", [*texts[i + 4 * i][:30], PASSAGE, *texts[i + 4 * i][30:50]]
    rows = [(i, " ".join(text), None, "a", None) for i, text in texts.items()] + [(9000, None, None, None, None), (9001, "", "x", "b", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(kind == "toxic")) for i, kind in kinds.items() if i < 300], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), kinds


def test_stages_drop_what_they_are_for(spark, corpus):
    root, kinds = corpus
    result = corpus_pipeline.run(spark, root)
    kept = {r["doc_id"] for r in result.collect()}
    assert {i for i, kind in kinds.items() if kind == "clean" and i > 3} <= kept
    assert not {i for i, kind in kinds.items() if kind in ("toxic", "leak")} & kept
    for i in (1, 2, 3):  # one of the text, its copy and its near copy
        assert len({i, 1000 + i, 2000 + i} & kept) == 1
    assert len({9000, 9001} & kept) == 1
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    library = Tokenizer.from_file(bpe.default_tokenizer())
    assert all(r["ids"] == library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids for r in result.collect())


def test_stages_keep_columns_and_run_without_rows(spark, corpus):
    root, _ = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
        assert stage(spark, docs.limit(0), root).count() == 0


@pytest.mark.parametrize("apply", [
    lambda docs, path: language.predict_languages(docs, language.language_samples(docs)),
    lambda docs, path: tokencount.token_counts(docs, path),
    lambda docs, path: exactdedup.exact_duplicates(docs),
    lambda docs, path: bpe.encode_documents(docs, digests=True),
    lambda docs, path: simhash.near_duplicates(docs),
    lambda docs, path: chat.conversation_digests(chat.chat_windows(docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).cast("long").alias("turn"), F.lit("user").alias("role"), "text"))),
])
def test_no_documents_give_no_rows(spark, tmp_path, apply):
    assert apply(spark.createDataFrame([], SCHEMA), str(tmp_path / "cache")).count() == 0


def test_queries_read_whole_tables(spark, corpus):
    root, kinds = corpus
    for query in (queries.document_copies, queries.document_near_copies, queries.document_toxicity):
        assert query(spark, root).count() == len(kinds) + 2
    leaks = {r["doc_id"] for r in queries.document_leaks(spark, root).collect()}
    assert leaks == {i for i, kind in kinds.items() if kind == "leak"}
