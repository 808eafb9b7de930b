"""Each corpus operator against brute force, a round trip or held-out accuracy, on rows made up here."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from citelink.llm import byte_bpe, domain_mixing, language_id, secret_scan, toxicity, window_digest
from citelink.llm.balanced_shards import even_shards
from citelink.llm.components import components
from citelink.llm.kdtree_search import top_k
from citelink.llm.line_dedup import drop_repeated_lines
from citelink.llm.minhash_dedup import near_duplicates, without_near_duplicates

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ti") for b in ("ra", "ben", "dor", "fil", "gus", "pan")]
LONG = "many different words " * 3000


def sentence(rng, words, count=40):
    return " ".join(rng.choice(words) for _ in range(count))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_bpe_equals_tiktoken_and_decodes(documents, vocabulary):
    rng = random.Random(1)
    parts = ["a", "aa", " ", "\n", "\t", "é", "漢", "😀", "12", "'s", "the", "ing", "_", "\x00", "　"]
    texts = ["", None, LONG, "a" * 500] + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    docs = documents(enumerate(texts)).withColumn("tokens", F.lit("clash"))
    encoded = byte_bpe.encode(docs, vocabulary)
    for row in byte_bpe.decode(encoded, vocabulary).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["tokens"], "<u4").tolist() == expected.encode_ordinary(text)
        assert row["decoded"].decode() == text


def test_shards_are_even_and_keep_groups(documents):
    rows = [(i, f"text {i % 60}" if i < 120 else "hot" if i < 300 else f"single {i}") for i in range(603)]
    placed = even_shards(documents(rows), "text", 10).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
        shards[row["text"]].add(row["shard"])
    assert len(placed) == 603 and len(slots) == 10
    assert all(sorted(found) == list(range(len(found))) and len(found) in (60, 61) for found in slots.values())
    assert sum(len(shards[f"text {i}"]) == 1 for i in range(60)) >= 50
    assert even_shards(documents([]), "text", 4).count() == 0


def test_fingerprints_follow_shared_text(documents):
    rng = random.Random(2)
    one, other = sentence(rng, WORDS, 400), sentence(rng, WORDS[::-1], 400)
    edited = one[: len(one) * 3 // 4] + other[: len(one) // 4]
    docs = documents(enumerate([one, edited, other, one, "", None, "short"]))
    counts = window_digest.level_counts(docs)
    prints = {r["doc_id"]: r["fingerprint"] for r in window_digest.add_fingerprints(docs, counts).collect()}
    assert prints[0] == prints[3] and prints[4] == prints[5] == ""
    assert window_digest.likeness(prints[0], prints[1]) > 0.5 > window_digest.likeness(prints[0], prints[2])
    assert window_digest.likeness(prints[0], "") == 0 and window_digest.likeness("", "") == 1


def test_entropy_levels_match_counting():
    data = np.frombuffer(random.Random(3).randbytes(300).replace(b"\x00", b"aaaa") + b"a" * 100, np.uint8)
    for at, level in enumerate(window_digest.entropy_levels(data)):
        counts = np.array(list(Counter(data[at : at + 64].tolist()).values())) / 64
        assert abs(-(counts * np.log2(counts)).sum() / 6 * 1000 - level) <= 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    matrix = rng.integers(-20, 20, (900, 8))
    matrix[100:400] = matrix[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    vectors = spark.createDataFrame(rows + [(None, [1] * 8), (5000, None)], "id long, vector array<long>")
    found = defaultdict(list)
    for row in top_k(vectors, F.col("id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["id"], row["score"]))
    for query in range(0, 900, 20):
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:7]
        assert found[query] == [(i, scores[i]) for i in best]
    assert top_k(vectors.where("id < 0"), F.lit(True), 3).count() == 0


@pytest.mark.parametrize("largest", [10**8, 9 * 10**17])
def test_top_k_of_large_values_equals_brute_force(spark, largest):
    matrix = np.random.default_rng(5).integers(-largest, largest, (120, 8)).astype(object)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(matrix.tolist())], "id long, vector array<long>")
    expected = set()
    for query in range(0, 120, 20):
        best = sorted((-(matrix[query] @ matrix[i]), i) for i in range(120) if i != query)[:5]
        expected |= {(query, place + 1, i, max(-(2**63), min(-score, 2**63 - 1))) for place, (score, i) in enumerate(best)}
    assert {tuple(row) for row in top_k(vectors, F.col("id") % 20 == 0, 5).collect()} == expected


def test_shards_keep_all_columns(documents):
    docs = documents([(1, "a"), (2, "a"), (3, None)]).withColumn("origin", F.lit("web")).withColumn("a.b", F.lit(1))
    placed = even_shards(docs, "text", 2)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert {row["origin"] for row in placed.collect()} == {"web"}


def test_secrets_are_found_where_they_stand(documents):
    rng = random.Random(5)
    # Made-up credentials.
    key = "".join(rng.choices("0123456789abcdef", k=32))
    letters = "ABCDEFGHJKMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789"
    random_text = "".join(rng.choices(letters, k=40))
    train = [(i, f"é {sentence(rng, ['identifier_name', 'ordinary_words', 'somewhere'])} token = '{''.join(rng.choices(letters, k=30))}'") for i in range(60)]
    plain = [(100 + i, sentence(rng, ["identifier_name", "ordinary_words", "somewhere", "another"])) for i in range(60)]
    ratios = secret_scan.learn_ratios(documents(train + plain))
    texts = {1: f"é API_KEY: \"{key}\" x", 2: f"see {random_text} there", 3: "identifier_name_of_something_2", 4: "", 5: None, 6: "token=abc token=token:abcdefgh"}
    found = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["secrets"]] for r in secret_scan.find_secrets(documents(texts.items()), ratios).collect()}
    assert found[1] == [("assign", 2, 12 + len(key)), ("hex", 12, 12 + len(key))]
    assert found[2] == [("random", 4, 44)]
    assert found[3] == found[4] == found[5] == found[6] == []


def test_random_secrets_are_found_inside_longer_runs(documents):
    rng = random.Random(11)
    # Made-up credentials.
    letters = "ABCDEFGHJKMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789"
    key = lambda: "".join(rng.choices(letters, k=40))
    names = ["identifier_name", "ordinary_words", "somewhere", "another_folder"]
    train = [(i, f"{sentence(rng, names)} token = '{key()}'") for i in range(60)]
    ratios = secret_scan.learn_ratios(documents(train + [(100 + i, sentence(rng, names)) for i in range(60)]))
    path = "/".join(names * 4) + "/"
    texts = {1: f"see {path}{key()} there", 2: f"{path}{key()}/{path}{key()}/{path}", 3: f"{path}2"}
    found = {r["doc_id"]: r["secrets"] for r in secret_scan.find_secrets(documents(texts.items()), ratios).collect()}
    size = len(path)
    for text, starts in {1: [4 + size], 2: [size, 2 * size + 41], 3: []}.items():
        assert len(found[text]) == len(starts)
        for span, start in zip(found[text], starts):
            assert span["kind"] == "random" and span["value"] == texts[text][span["start"] : span["stop"]]
            # The whole secret, with at most the neighbouring word of the path on each side.
            assert start - len("folder/") <= span["start"] <= start
            assert start + 40 <= span["stop"] <= start + 40 + len("/identifier")


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    roots = {row["node"]: row["root"] for row in components(links).collect()}
    assert all(roots[i] == 0 for i in range(1, 41)) and roots[101] == 100


def test_components_around_a_much_linked_node(spark):
    rng = random.Random(10)
    links = [(5, i) for i in range(400, 900)] + [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)] + [(899, 3)]
    root, before = {i: i for link in links for i in link}, None
    while root != before:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {row["node"]: row["root"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert {i: found.get(i, i) for i in linked} == {i: root[i] for i in linked}


def test_near_duplicates_equal_brute_force(documents):
    rng = random.Random(6)
    rows = [(0, ""), (1, None), (2, "one two"), (3, "One TWO"), (4, LONG), (5, " \n")]
    for group in range(12):
        base = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(120)]
        for _ in range(9):
            words = list(base)
            for _ in range(rng.randrange(6)):
                words[rng.randrange(120)] = "changed" + str(rng.randrange(1000))
            rows.append((len(rows), " ".join(words)))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    alike = [(i, j) for i in sets for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    root, before = {i: i for i in sets}, None
    while root != before:
        before = dict(root)
        for i, j in alike:
            root[i] = min(root[i], root[j])
    docs = documents(rows)
    found = near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    kept = without_near_duplicates(docs.union(docs.where("doc_id = 4")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in root if root[i] == i)


def test_languages_are_told_apart(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, WORDS[:18] if i % 2 else WORDS[18:]), "one" if i % 2 else "two", "s", 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    model = language_id.learn_languages(docs.where("doc_id < 150"))
    held = docs.where("doc_id >= 150").union(spark.createDataFrame([(900, None, None, "s", 0), (901, "12 !", None, "s", 0)], docs.schema))
    for row in held.withColumn("found", language_id.language(held, model)).collect():
        assert row["found"]["nearest"] == (row["lang"] or "und") and 0 <= row["found"]["score"] <= 1


def test_languages_with_few_documents_are_learned(spark):
    rows = [(i, f"{WORDS[i % 36]} {WORDS[i // 36]}", f"language {i}" if i < 40 else "common") for i in range(60)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(model.languages) == {lang for _, _, lang in rows}


def test_repeated_lines_stay_in_the_first_document_only(documents):
    rows = [(3, "A shared line here \nown line of three\nshort\n"), (1, "a SHARED line here\nshort\na shared line here"), (2, None), (4, ""), (5, "\ta shared line here")]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(documents(rows)).collect()}
    assert found == {3: ("own line of three\nshort\n", 4, 1), 1: (rows[1][1], 3, 0), 2: (None, 1, 0), 4: ("", 1, 0), 5: ("", 1, 1)}


def test_repeated_lines_equal_brute_force(documents):
    rng = random.Random(11)
    pool = [sentence(rng, WORDS, rng.choice([1, 2, 6])) for _ in range(60)] + ["", "ten chars!", "nine char"]
    rows = []
    for i in rng.sample(range(1000), 150):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randrange(6))]
        rows.append((i, "\n".join([*lines, "The same licence everywhere", f"only in document {i}"])))
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[line.strip().lower()].add(i)
    expected = {}
    for i, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if len(line.strip()) < 10 or i == min(holders[line.strip().lower()])]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = drop_repeated_lines(documents(rows)).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found} == expected


def test_severity_rises_with_the_grade(documents, spark):
    rng = random.Random(8)
    # Made-up stand-ins for insults.
    rows = [(i, sentence(rng, WORDS) + (" zogrum" + rng.choice(["", "s", "ed"])) * (i % 5 == 0) + " vexnarg" * (i % 10 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, 2 if i % 10 == 0 else int(i % 5 == 0)) for i in range(400)], "doc_id long, grade long")
    docs = documents(rows)
    model = toxicity.learn_severity(docs, labels)
    found = dict(docs.select("doc_id", toxicity.severity(docs, model)).where("doc_id >= 400").collect())
    assert all((found[i] >= 0.5) == (i % 5 == 0) for i in found)
    assert min(found[i] for i in found if i % 10 == 0) > max(found[i] for i in found if i % 10 == 5)
    assert toxicity.learn_severity(docs, labels.where("grade = 0")).severity(pa.array(["x", None])).tolist() == [0, 0]


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mixing_meets_the_targets(spark, least):
    rng = random.Random(9)
    rows = [(i, sentence(rng, WORDS[:18] if i % 4 else WORDS[18:]), "one" if i % 4 else "two") for i in range(400)] + [(500, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    classifier = domain_mixing.learn_domains(docs, docs)
    held = Counter()
    for row in domain_mixing.mixed(docs, classifier, {"one": 1, "two": 1}, least).collect():
        assert row["rate"] >= least
        for domain, chance in row["domains"].items():
            held[domain] += chance * row["tokens"] * row["rate"]
    assert abs(held["one"] / sum(held.values()) - 0.5) < 0.01


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mixing_brings_a_rare_domain_to_its_target(spark, least):
    rng = random.Random(10)
    rows = [(i, sentence(rng, WORDS[:18] if i % 100 else WORDS[18:]), "one" if i % 100 else "two") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    classifier = domain_mixing.learn_domains(docs, docs)
    held = Counter()
    for row in domain_mixing.mixed(docs, classifier, {"one": 4, "two": 1}, least).collect():
        for domain, chance in row["domains"].items():
            held[domain] += chance * row["tokens"] * row["rate"]
    assert abs(held["two"] / sum(held.values()) - 0.2) < 0.01
    _, totals = domain_mixing.mixed_with_totals(docs, classifier, {"one": 4, "two": 1}, least, most=3.0)
    wanted, reached = totals["two"]
    assert reached < wanted / 2


@pytest.mark.parametrize("domains", [["one"], ["one", "two"]])
def test_mixing_counts_words_across_lines_and_texts_without_spaces(spark, domains):
    texts = ["ka lo mi", "\nka\nlo\t mi\n", "漢字" * 50, "", None]
    docs = spark.createDataFrame([(i, text, domains[i % len(domains)]) for i, text in enumerate(texts)], "doc_id long, text string, domain string")
    found = domain_mixing.mixed(docs, domain_mixing.learn_domains(docs, docs), {"one": 1, "two": 1}).collect()
    assert {row["doc_id"]: row["tokens"] for row in found} == {0: 3, 1: 3, 2: 100, 3: 1, 4: 1}
