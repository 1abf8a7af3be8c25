"""Jobs without reference SQL: a brute-force version of the sentiment rules, and
properties of the enrichment and topic jobs on the smallest table set."""

import math
import unicodedata
import uuid

import duckdb
from pyspark.sql import functions as F

from branchlens.operators import sentiment as S
from branchlens.plans import enrich

def _edge_strip(w: str) -> str:
    # Strips Unicode punctuation and symbols from both ends of a word.
    start, end = 0, len(w)
    while start < end and _is_punct(w[start]):
        start += 1
    while end > start and _is_punct(w[end - 1]):
        end -= 1
    return w[start:end]


def _is_punct(ch: str) -> bool:
    return unicodedata.category(ch)[0] in ("P", "S")


def _is_space(ch: str) -> bool:
    return unicodedata.category(ch).startswith("Z") or ch in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"


def brute_force_score(text, lexicon):
    text = text or ""
    parts, cur = [], ""
    for ch in text:
        if _is_space(ch):
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    words = [w for w in (_edge_strip(p) for p in parts) if len(w) > 1]
    caps = sum(1 for w in words if w == w.upper() and w != w.lower())
    cap_diff = 0 < caps < len(words)
    lower = [w.lower() for w in words]
    but = lower.index(S.CONTRAST) + 1 if S.CONTRAST in lower else 0
    total = 0.0
    for i, w in enumerate(words, start=1):
        if w.lower() not in lexicon:
            continue
        v = lexicon[w.lower()]
        sign = (v > 0) - (v < 0)
        if cap_diff and w == w.upper() and w != w.lower():
            v += sign * S.CAPS_BOOST
        for j, scale in enumerate(S.DISTANCE_SCALES, start=1):
            if i - j >= 1:
                prev = lower[i - j - 1]
                if prev in S.BOOSTERS:
                    v += sign * S.BOOST * scale
                elif prev in S.DAMPENERS:
                    v -= sign * S.BOOST * scale
        for j in range(1, len(S.DISTANCE_SCALES) + 1):
            if i - j >= 1 and lower[i - j - 1] in S.NEGATORS:
                v *= S.NEGATION
        if but:
            v *= S.BEFORE_BUT if i < but else (S.AFTER_BUT if i > but else 1.0)
        total += v
    if total != 0:
        q = text.count("?")
        emphasis = min(text.count("!"), S.MAX_EXCLAMATIONS) * S.EXCLAMATION_BOOST
        emphasis += S.QUESTION_CAP if q > 3 else (q * S.QUESTION_BOOST if q > 1 else 0.0)
        total += math.copysign(emphasis, total)
    return round(total / math.sqrt(total * total + S.ALPHA), 4)


def test_sentiment_matches_brute_force(spark, sf001):
    lexicon = {r["token"]: r["valence"] for r in spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet").collect()}
    reviews = {r["id"]: r["commentaire"] for r in spark.read.parquet(f"{sf001}/reviews.parquet").collect()}
    got = {r["id"]: (r["score"], r["sentiment"]) for r in enrich.score_review_sentiment(spark, sf001).collect()}
    assert set(got) == set(reviews)
    mismatches = [i for i, t in reviews.items() if abs(got[i][0] - brute_force_score(t, lexicon)) > 1e-4]
    assert not mismatches, [(reviews[i], got[i], brute_force_score(reviews[i], lexicon)) for i in mismatches[:3]]
    labels = {s for _, s in got.values()}
    assert labels <= {"Positive", "Negative", "Neutral"}


def test_enrichment_one_row_per_review(spark, sf001):
    out = enrich.weekly_review_enrichment(spark, sf001)
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    assert out.count() == reviews.count() == out.select("id").distinct().count()
    langs = {r["lang"] for r in spark.read.parquet(f"{sf001}/lang_samples.parquet").select("lang").distinct().collect()}
    assert {r["langue"] for r in out.select("langue").distinct().collect()} <= langs | {"unknown"}
    topics = {r["topic"] for r in out.select("topic").distinct().collect()}
    assert topics <= {"Topic 0", "Topic 1", "Topic 2", "Topic 3", "Inconnu"}
    blank = out.where(F.col("commentaire").isNull() | (F.trim("commentaire") == "")).collect()
    assert blank and all(r["langue"] == "unknown" and r["sentiment"] == "Neutral" and r["topic"] == "Inconnu"
                         for r in blank)
    langue = {r["id"]: r["langue"] for r in enrich.detect_review_language(spark, sf001).collect()}
    assert all(langue[r["id"]] == r["langue"] for r in out.select("id", "langue").collect())


def test_enrichment_reloads_its_table_under_a_view(spark, sf001):
    name = f"enriched_{uuid.uuid4().hex[:8]}"
    first = enrich.weekly_review_enrichment(spark, sf001, name).count()
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name}_view AS SELECT count(*) AS n FROM {name}")
    assert enrich.weekly_review_enrichment(spark, sf001, name).count() == first
    assert spark.table(f"{name}_view").first()["n"] == first > 0


def test_topic_jobs_shapes(spark, sf001):
    terms = enrich.topic_top_terms(spark, sf001).collect()
    assert len(terms) == 40 and {r["topic"] for r in terms} == {0, 1, 2, 3}
    fitted = enrich.fit_review_topics(spark, sf001).collect()
    assert len(fitted) == 4 and all(len(r["terms"]) == 10 for r in fitted)
    mix = enrich.review_topic_mixture(spark, sf001)
    nonzero = mix.where(F.aggregate("topic_mixture", F.lit(0.0), lambda a, x: a + x) > 0).collect()
    assert nonzero and all(abs(sum(r["topic_mixture"]) - 1) < 1e-6 for r in nonzero)
    named = enrich.notebook_topic_naming(spark, sf001)
    names = {r["topic"]: r["name"] for r in spark.read.parquet(f"{sf001}/topic_names.parquet").collect()}
    assert all(r["topic_name"] == names.get(r["topic"]) for r in named.collect())


def test_sentiment_by_language_shares(spark, sf001):
    rows = enrich.sentiment_by_language(spark, sf001).collect()
    per_lang = {}
    for r in rows:
        per_lang[r["langue"]] = per_lang.get(r["langue"], 0.0) + r["share"]
    assert all(abs(v - 1) < 1e-9 for v in per_lang.values())
    staged = duckdb.sql(f"""SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY auteur, commentaire,
        banque_id, date_review ORDER BY id) AS rn FROM '{sf001}/reviews.parquet')
        WHERE rn = 1 AND commentaire IS NOT NULL AND commentaire <> ''""").fetchall()[0][0]
    assert sum(r["reviews"] for r in rows) == staged


def test_topic_share_by_bank_sums_to_one(spark, sf001):
    rows = enrich.topic_share_by_bank(spark, sf001).collect()
    per_bank = {}
    for r in rows:
        per_bank[r["bank_name"]] = per_bank.get(r["bank_name"], 0.0) + r["share"]
    assert rows and all(abs(v - 1) < 1e-9 for v in per_bank.values())
