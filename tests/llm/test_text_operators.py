"""Per-text operators against brute force and round trips.  All texts, credentials and
questions here are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from branchlens.llm import decontamination, language_mixture, quality, secret_scan, simhash, token_counts, token_files
from branchlens.llm.byte_bpe import read_vocabulary
from branchlens.llm.token_counts import ChunkCounts, Transducer

PARTS = [" ", "  ", "\n", "\t", "a", "The", "é", "ñ", "1", "22", ".", "...", "$$", "<|endoftext|>", "\xa0", "'s", "'ll", "\x01", "b,", "c.",
         "語", "😀", "\x1c", " \n", "=====", "ing", "tion", "\r\n", "     "]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def odd_texts(n=3000):
    draw = random.Random(4)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(n)]


def test_counts_and_ids_equal_the_tokenizer(tokenizer_json):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json)
    counter, encoder = ChunkCounts(Transducer(read_vocabulary(tokenizer_json))), token_files.PieceIds(tokenizer_json, most=200)
    texts = odd_texts()
    for low in range(0, len(texts), 100):
        found, sizes = encoder.texts(pa.array(texts[low:low + 100]))
        for text, ids in zip(texts[low:low + 100], np.split(found, np.cumsum(sizes)[:-1])):
            expected = whole.encode(text, add_special_tokens=False).ids
            assert counter.text(text) == len(expected), repr(text)
            assert ids.tolist() == expected, repr(text)


@pytest.mark.parametrize("chunk", [1, 2, 5, 17])
def test_state_maps_of_chunks_compose(tokenizer_json, monkeypatch, chunk):
    counter = ChunkCounts(Transducer(read_vocabulary(tokenizer_json)))
    texts = odd_texts(800) + ["The cat sat on<|endoftext|> the mat, didn't it? " * 3, "a" * 90, " " * 40 + "x"]
    whole = [counter.whole(t) for t in texts]
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    assert [counter.text(t) for t in texts] == whole
    # Any grouping gives the same map.
    a, b, c = (counter.state_map(t) for t in ("The cat s", "at on the m", "at, or not"))
    assert counter.compose(counter.compose(a, b), c) == counter.compose(a, counter.compose(b, c))


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_levels_round_trip_and_single_access(n):
    ids = np.random.default_rng(n).choice([0, 3, 255, 256, 50256, 65535, 65536, 2**24, 2**32 - 1], n).astype(token_files.IDS)
    levels = token_files.encode_levels(ids)
    assert (token_files.decode_levels(levels) == ids).all()
    assert [token_files.id_at(levels, i) for i in range(n)] == ids.tolist()


def test_fingerprint_links_equal_all_pairs():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 60, np.uint64)
    near = np.concatenate([base, *(base ^ (np.uint64(1) << draw.integers(0, 64, 60, np.uint64)) for _ in range(6))])
    near = np.unique(near)
    near = near[np.lexsort(np.bitwise_count(near.view(np.uint8).reshape(-1, 8)).T[::-1])]
    a, b = simhash.linked(near, near, 3)
    close = np.bitwise_count(near[:, None] ^ near[None]) <= 3
    label = np.arange(len(near))
    for _ in range(len(near)):
        label = np.array([label[row].min() for row in close])
    where = {v: n for n, v in enumerate(near.view(np.int64).tolist())}
    assert all(label[where[x]] == label[where[y]] for x, y in zip(a.tolist(), b.tolist()))
    assert len(near) - len(a) == len(set(label.tolist()))


def test_fingerprint_reads_long_texts_in_parts(monkeypatch):
    text = " ".join(random.Random(1).choice(["one", "Two", "three", "four"]) for _ in range(1000)) + " \n"
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "_WORDS_AT_ONCE", 7)
    assert simhash.fingerprint(text, 3) == whole
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n ", 3) == 0


def test_secrets_follow_names():
    # Made-up credentials.
    text = 'base = "qX7vR2mK9pLw"\ndb_passphrase = base\ncolour = "qX7vR2mK9pLx"\npassword: hunter22x'
    held = {text[s.start:s.end] for s in secret_scan.literal_spans(text)}
    assert held == {"qX7vR2mK9pLw", "hunter22x"}
    assert [secret_scan.KINDS[s.kind] for s in secret_scan.pattern_spans(text)] == ["assign"]
    assert secret_scan.pattern_spans("secret:token:abcdefg") == []


def test_secrets_of_any_length_and_in_long_sums():
    # Made-up credentials.
    draw = random.Random(5)
    key = "".join(draw.choice("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789") for _ in range(9000))
    late = "-" * 300 + key[:2000]
    for value in (key, late):
        text = f'signing_key = "{value}"'
        assert [text[s.start:s.end] for s in secret_scan.literal_spans(text)] == [value]
    text = 'signing_key = "qX7vR2" + "mK9pLw" + "tB4nZ8" + \'cD5g\' + other=1'
    assert [text[s.start:s.end] for s in secret_scan.literal_spans(text)] == ["qX7vR2", "mK9pLw", "tB4nZ8", "cD5g"]
    doubled = 'key = "qX7vR2mK9pLw"\n' + "key = key + key + key\n" * 500
    assert [doubled[s.start:s.end] for s in secret_scan.literal_spans(doubled)] == ["qX7vR2mK9pLw"]


SECRET = "qX7vR2mK9pLw"  # made up


@pytest.mark.parametrize("text", [
    'signing_key = """%s"""', "signing_key = '''%s'''", 'signing_key = f"%s"', 'signing_key: str = "%s"', "signing_key: string | null = '%s'",
    'signing_key: Optional[str]="%s"', 'signing_key = (\n    "%s"\n)', "signing_key = `%s`", 'os.environ["signing_key"] = "%s"',
    "<signing_key>%s</signing_key>", '<signing_key scope="all">\n %s\n</signing_key>', 'signing_key = base\nbase = "%s"',
    'signing_key = (base)\nbase = other\nother = "%s"', '{"signing_key": "%s"}', "export SIGNING_KEY=%s", 'f(signing_key="%s", x=1)',
    'signing_key = ["%s", "x"]', 'command = "run --signing_key=%s now"', 'a = b\nb = a\nsigning_key = a + "%s"', "auth:\n  signing_key: %s"])
def test_secrets_in_any_syntax(text):
    text = text % SECRET
    assert [text[s.start:s.end] for s in secret_scan.literal_spans(text)] == [SECRET]


@pytest.mark.parametrize("text", [
    'signing_key = load("%s")', 'auth = {"user": "%s"}', "signing_key = {{ %s }}", 'signing_key == "%s"', 'colour = "%s"', "<colour>%s</colour>",
    "signing_key = (%s)", "signing_key\n%s", 'signing_key = other\nlater("%s")', "signing_key = ", "<signing_key>", 'signing_key = """%s'])
def test_what_only_looks_like_a_secret(text):
    text = text.replace("%s", SECRET)
    assert secret_scan.literal_spans(text) == []


def test_mixture_finds_both_languages():
    texts = {"x": "babo dabo gabo labo ", "y": "nisi fisi kisi tisi "}
    grams = np.column_stack([language_mixture.gram_counts(t * 20) + 0.5 for t in texts.values()])
    model = language_mixture.LanguageModel(list(texts), grams / grams.sum(axis=0))
    assert language_mixture.language_shares(texts["x"] * 5, model) == {"x": pytest.approx(1.0)}
    both = language_mixture.language_shares(texts["x"] * 30 + texts["y"] * 10, model)
    assert both["x"] == pytest.approx(0.75, abs=0.05) and both["y"] == pytest.approx(0.25, abs=0.05)
    assert language_mixture.language_shares("12 !? ", model) == language_mixture.language_shares(None, model) == {}


def test_quality_separates_repeated_words():
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    texts = [(" ".join(draw.choice(words) for _ in range(60)), 1) if n % 2 else (" ".join([draw.choice(words)] * 60), 0)
             for n in range(300)]
    samples = []
    for text, label in texts[:200]:
        counts = sum(np.bincount(f, minlength=quality.BUCKETS) for f in quality.features(text))
        found = np.flatnonzero(counts)
        samples.append((found, (counts[found] / counts.sum()).astype(np.float32), label))
    model = quality.train(samples)
    assert np.mean([(quality.quality(t, model) > 0.5) == label for t, label in texts[200:]]) > 0.95
    assert 0 <= quality.quality(None, model) <= 1


def test_templates_hide_values():
    words = decontamination.Words()
    first, _ = decontamination.template("A train takes Anna 12 km in 3 hours.", words)
    other, _ = decontamination.template("A train takes Boris 45 miles in 7 minutes.", words)
    assert first.tolist() == other.tolist()


def test_quality_model_learns_from_odd_rows(spark):
    docs = spark.createDataFrame([(n, "fine words here" if n % 2 else "bad bad bad") for n in range(40)]
                                 + [(1, "fine words here"), (None, "x"), (50, None), (51, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(40)] + [(1, 1), (None, 1), (50, 1), (51, 0), (60, None), (2, 7), (3, -1)],
                                   "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    assert quality.quality("fine words here", model) > 0.5 > quality.quality("bad bad bad", model)
    assert quality.quality("any", quality.fit_quality_model(docs, labels.limit(0))) == 0.5
