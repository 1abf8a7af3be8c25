"""The corpus jobs on a small table with odd rows, compared with plain Python versions.
All texts and credentials are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from branchlens.llm import jobs, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    draw = random.Random(8)
    words = {"en": "the of and rate loan bank house with there".split(), "fr": "le des une prêt banque été avec où maison".split()}
    rows = []
    for n in range(240):
        lang = draw.choice(["en", "fr"])
        rows.append([n, " ".join(draw.choice(words[lang]) for _ in range(draw.randint(20, 90))), lang, draw.choice(["web", "books", "news", None])])
    for n in range(240, 300):  # copies, and copies with one more word
        like = rows[draw.choice([3, 3, 3, 4, 5])]
        rows.append([n, like[1] + draw.choice(["", "", " End"]), like[2], "web"])
    rows += [[300, None, None, None], [301, "", "en", "web"], [302, " \n\t", None, "web"], [303, "One", "en", "Émile"], [304, "ONE\x0btwo\xa0three", "en", "web"],
             [305, "12 ... !?", "en", "web"], [306, 'password = "hunter22x"; token:abc AKIA' + "Q7" * 9 + " " + "0af3" * 7, "en", "web"],
             [307, "é🙂 api-key secret: abcdefg api_key='zzzzzz' " + "ab" * 11, "fr", "books"], [308, "PassWd=" + "x/9" * 5 + " AKIA12", None, None]]
    return rows


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = made_up_documents()
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(str(folder / "documents.parquet"))
    labels = [(n, int(row[2] == "en")) for n, row in enumerate(rows[:240])] + [(1, None), (None, 1), (9999, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(folder / "labels.parquet"))
    return str(folder), {row[0]: row[1:] for row in rows}


def by_id(found):
    rows = found.collect()
    result = {r["doc_id"]: r for r in rows}
    assert len(result) == len(rows)
    return result


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_fingerprints_and_components(spark, stored, monkeypatch):
    folder, docs = stored
    monkeypatch.setattr(simhash, "TILE", 40)
    prints = {}
    for n, (text, *_) in docs.items():
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[n] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    smallest = {n: n for n in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if smallest[b] < smallest[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    smallest[a], changed = smallest[b], True
    found = by_id(jobs.near_duplicate_documents(spark, folder))
    assert {n: (r["fingerprint"], r["component_id"]) for n, r in found.items()} == {n: (f"{prints[n]:016x}", smallest[n]) for n in docs}


def test_shards(spark, stored):
    folder, docs = stored
    found = by_id(jobs.corpus_shards(spark, folder))
    assert {n: (r["size"], r["text_crc32"]) for n, r in found.items()} == {
        n: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for n, (text, *_) in docs.items()}
    slots, sizes = defaultdict(list), Counter()
    for r in found.values():
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in found.values())


def test_mix(spark, stored):
    folder, docs = stored
    sizes = {n: len(WORD.findall(text or "")) for n, (text, *_) in docs.items()}
    of_source = Counter()
    for n, (*_, source) in docs.items():
        of_source[source] += sizes[n]
    order = sorted(of_source, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    target, rest, still = {}, 1.5 * sum(sizes.values()), set(order)
    while still:
        share = {s: rest * weight[s] / sum(weight[t] for t in still) for s in still}
        full = {s for s in still if share[s] > 2 * of_source[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * of_source[s] for s in full}
        rest -= sum(target[s] for s in full)
        still -= full
    found = by_id(jobs.source_mix(spark, folder))
    taken = Counter()
    for n, r in found.items():
        source = docs[n][2]
        assert (r["size"], r["source_size"]) == (sizes[n], of_source[source]) and math.isclose(r["target"], target[source], rel_tol=1e-9)
        assert r["taken"] in [k * sizes[n] for k in range(3)]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= max(0.05 * target[s], 90) for s in order)


def test_languages(spark, stored):
    folder, docs = stored
    found = by_id(jobs.document_languages(spark, folder))
    assert all(r["held_out"] == (zlib.crc32(str(n).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for n, r in found.items())
    assert {n for n, r in found.items() if r["lang_pred"] == "und"} == {300, 301, 302, 305}
    assert all(found[n]["lang_pred"] == docs[n][1] for n in range(300))


def test_secrets(spark, stored):
    folder, docs = stored
    patterns = {"assign": r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    shortest = {"assign": 6, "access": 20, "hex": 24}
    found = by_id(jobs.secrets_in_documents(spark, folder))
    for n, (text, *_) in docs.items():
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, text or "", re.A) if len(m[1]) >= shortest[kind])
        digest = hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans).encode()).hexdigest()
        counts = Counter(s[3] for s in spans)
        r = found[n]
        assert (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) == (*(counts[k] for k in patterns), digest)
        assert {f"{kind}:{a}:{b}" for a, _, b, kind in spans} <= set(r["spans"].split(","))


def test_quality(spark, stored):
    folder, docs = stored
    found = by_id(jobs.document_quality(spark, folder))
    assert set(found) == set(docs)
    assert all(r["held_out"] == (zlib.crc32(str(n).encode()) % 5 == 0) and 0 <= r["score"] <= 1
               and r["predicted"] == int(r["score"] >= 0.3) for n, r in found.items())
    held_out = [n for n in range(240) if found[n]["held_out"]]
    assert sum((found[n]["score"] >= 0.5) == (docs[n][1] == "en") for n in held_out) >= 0.95 * len(held_out)
