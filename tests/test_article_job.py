"""Tests for the article ingestion job and for embedding images and passages into one collection."""

import hashlib
import re
from dataclasses import replace

import numpy as np
import pytest
from pictolex.jobs.answering import search_texts
from pictolex.jobs.articles import CHUNK_KEY
from pictolex.models.encoders import HashingEncoder
from pictolex.operators.inference import embed_texts
from pictolex.plans import articles, articles_sql, images
from tests.brute_force import l2_normalize
from tests.fakes import NegatedEncoder
from tests.pictures import load_files
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    load_table,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


def revisions(spark, *rows):
    """Create a revisions DataFrame from ``(revision_id, article_id, html)`` tuples. Higher IDs get later timestamps."""
    return make_df(
        spark,
        "articles",
        [
            (rev_id, article_id, "u", "en", day(rev_id), day(rev_id), html)
            for rev_id, article_id, html in rows
        ],
    )


def words(count, last_word="end"):
    return " ".join([*(f"w{n}" for n in range(count - 1)), last_word])


def hashed(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    buckets = [
        int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 512 for token in tokens
    ]
    return l2_normalize(np.bincount(buckets, minlength=512))


def test_article_ingest_stores_expected_chunks_and_vectors(spark, data_dir):
    chunks = articles.article_ingest(spark, data_dir).toArrow()
    columns = [*CHUNK_KEY, "revision_id", "title", "text"]
    assert_same_rows(
        chunks.select(columns),
        run_sql(articles_sql.STORED_CHUNKS, data_dir).select(columns),
    )
    assert len(chunks["id"].unique()) == len(chunks)
    np.testing.assert_allclose(
        chunks["vector"].to_pylist(),
        list(map(hashed, chunks["text"].to_pylist())),
        atol=1e-7,
    )


def test_shared_space_encoder_embeds_all_valid_images_and_passages(spark, data_dir):
    embeddings = images.embed_in_shared_space(spark, data_dir).toArrow().to_pandas()
    assert embeddings["encoder"].nunique() == 1 and embeddings["encoder"][0].startswith(
        "shared-space-"
    )
    image_rows, text_rows = (
        embeddings[embeddings["modality"] == name].set_index("source")
        for name in ("image", "text")
    )
    assert sorted(image_rows.index) == sorted(
        load_files(data_dir).query("outcome == 'written'").index
    )
    passages = load_table(data_dir, "passages")
    passages_with_tokens = passages[passages["text"].str.contains(r"[^\W_]", na=False)]
    assert len(text_rows) == len(passages_with_tokens)
    np.testing.assert_allclose(
        np.linalg.norm(np.stack(embeddings["vector"]), axis=1), 1, atol=1e-6
    )


def test_native_spark_hashing_matches_python_encoder(spark, small_data_dir):
    texts = ["a", "Owl owl, OWL and Việt 42", words(3000), "?!", None]
    df = make_df(spark, "id int, text string", list(enumerate(texts)))
    native_rows = collect_sorted_tuples(
        embed_texts(df, ["id"], HashingEncoder(), rounded=False)
    )
    np.testing.assert_allclose(
        [vector for _, vector, _ in native_rows[:3]],
        HashingEncoder().load()(texts[:3]),
        atol=1e-15,
    )
    assert (
        native_rows[3:]
        == collect_sorted_tuples(
            embed_texts(df, ["id"], NegatedEncoder(HashingEncoder()))
        )[3:]
    )
    assert not re.search(
        "Python|InArrow", get_physical_plan(articles.text_embed(spark, small_data_dir))
    )
