"""The text operators against brute force and exact round trips, on small rows.

All texts, addresses, card and phone numbers and control strings below are made
up for the tests.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest

from returnflow.llm import (
    conversations, exact_dedup, jaccard_join, mixing, neighbours, packing, personal_data, quality, queries, url_filter, warc,
)

DOCS = "doc_id long, text string, lang string, source string, copies long"
BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, BASE, "en", "a", 7),
    (2, BASE + " more", "en", "a", 7),
    (3, BASE, None, "b", None),
    (4, None, "en", None, 7),
    (5, "", "en", "b", 7),
    (6, "two words", "en", "b", 7),
    (7, "Two  WORDS", "en", "c", 7),
    (8, "other " * 30, "en", None, 7),
    (9, "x" * 600_000 + " long", "en", "c", 7),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def _components(rows, size, percent):
    sets = {i: _shingles(t, size) for i, t in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def test_jaccard_components_match_brute_force(spark, docs, empty):
    rng = np.random.default_rng(3)
    edited = [(100 + i, " ".join("changed" + str(i) if j in rng.integers(0, 60, i % 5) else w for j, w in enumerate(BASE.split())), "en", "a", 0) for i in range(30)]
    rows = ROWS + edited
    frame = spark.createDataFrame(rows, DOCS)
    for size, percent in ((3, 90),):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.linked_components(frame, size, percent).collect()}
        assert got == _components([r[:2] for r in rows], size, percent)
    assert {r.doc_id for r in jaccard_join.one_per_component(docs).collect()} == {1, 4, 5, 6, 8, 9}
    assert jaccard_join.linked_components(empty).count() == 0


def test_exact_copies_with_spilling(spark, docs, empty):
    many = spark.createDataFrame([(i, f"text {i % 40}" * 20, "en", "a", 0) for i in range(400)] + ROWS, DOCS)
    groups = defaultdict(list)
    for r in many.collect():
        groups[r.text or ""].append(r.doc_id)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for table_bytes in (exact_dedup.TABLE_BYTES, 2_000):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_copies(many, table_bytes).collect()}
        assert got == expected
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 5, 6, 7, 8, 9}
    assert exact_dedup.exact_copies(empty).count() == 0


def test_exact_copies_take_no_other_text_along(spark):
    rows = [(1, "a"), (None, "a"), (None, "b"), (None, "c"), (2, "d"), (3, "d"), (2, "e")]
    kept = exact_dedup.without_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("a", 1), ("b", None), ("c", None), ("d", 3), ("e", 2)]


def test_one_row_stays_of_each_text(spark):
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "b", "y"), (None, "c", "x"), (None, "b", "z"), (4, None, "x"), (4, "", "x")]
    frame = spark.createDataFrame(rows * 2, "doc_id long, text string, source string").repartition(3)
    for table_bytes in (exact_dedup.TABLE_BYTES, 100):
        kept = exact_dedup.without_exact_copies(frame, table_bytes).collect()
        assert sorted((r.text or "", r.doc_id, r.source) for r in kept) == [("", 4, "x"), ("a", 1, "x"), ("b", 3, "y"), ("c", None, "x")]


def test_mix_reaches_targets_and_repeats(spark, empty):
    frame = spark.createDataFrame([(i, "w " * (i % 7), "en", (None, "a", "b", "c")[i % 4], 0) for i in range(2_000)], DOCS)
    weights = mixing.cycled_weights(frame)
    plan = mixing.mixing_plan(frame, weights, 1.5, 2).collect()
    assert len(plan) == 2_000 and plan and sorted(plan, key=str) == sorted(mixing.mixing_plan(frame, weights, 1.5, 2).collect(), key=str)
    taken, target = defaultdict(int), {}
    for r in plan:
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in plan)) < 1e-6
    mixed = mixing.mixed_documents(frame, weights, 1.5, 2)
    assert mixed.columns == frame.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mixing_plan(empty, weights).count() == 0


def test_url_rules_by_suffix_and_prefix(spark):
    urls = ["http://A.com/x?y", "https://b.a.com/en/1#t", "http://a.com", "ftp://xa.com/en/", None, "no scheme", "http://a.com:80/en/", "x://a.com/en/\nz", "x://a.com/en/\nz"]
    rules = spark.createDataFrame([("a.com", "/en/", "block"), ("com", "/", "allow"), ("com", "/e", None)], "host string, path string, verdict string")
    frame = spark.createDataFrame([(i, u, "host") for i, u in enumerate(urls)], "id long, url string, host string")
    got = [r.judged for r in url_filter.judged_urls(frame, rules, unlisted="unknown").orderBy("id").collect()]
    assert [j.rule for j in got] == ["com/", "a.com/en/", None, "com/", None, None, None, "a.com/en/", "a.com/en/"]
    assert [j.verdict for j in got] == ["allow", "block", "unknown", "allow", "unknown", "unknown", "unknown", "block", "block"]
    assert (got[0].host, got[0].path, got[4].host, got[5].path) == ("a.com", "/x", "", "")


def test_reply_trees_pick_the_best_branch_and_read_back(spark):
    said = "<|im_end|>\n<\\|im_start|>assistant é <"
    rows = [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", said, 5.0),
            (1, 4, 3, "a\nb", None, 1.0), (2, 1, 99, None, "alone", None), (3, 1, 2, "user", "x", 1.0), (3, 2, 1, "user", "y", 1.0)]
    frame = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    got = {(r.conv_id, r["rank"]): r for r in conversations.formatted_conversations(frame, branches=2).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    best = got[1, 1]
    assert conversations.read_turns(best.formatted) == [("user", "hi"), ("assistant", said), ("a\nb", "")]
    assert [conversations.unescaped(best.formatted[m.start : m.end]) for m in best.loss_mask] == [said]
    assert conversations.read_turns(got[1, 2].formatted)[-1] == ("assistant", "low")


def test_turns_without_a_conversation_id_form_one_conversation(spark):
    big = 2**53 + 1
    turns = spark.createDataFrame([(None, 0, "user", "hi"), (None, 1, "assistant", "yes"), (big, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    formatted = conversations.formatted_conversations(conversations.linear_replies(turns))
    assert {r.conv_id: conversations.read_turns(r.formatted) for r in formatted.collect()} == {None: [("user", "hi"), ("assistant", "yes")], big: [("user", "x")]}
    assert {r.conv_id: r.n_turns for r in conversations.conversation_digests(formatted).collect()} == {None: 2, big: 1}


def test_archives_round_trip_payloads_that_hold_records(spark, tmp_path):
    inner = "x" * 90 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\nWARC/1.1\r\né"
    rows = [(1, "http://a b\r\n", inner), (2, None, inner), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "WARC/1.1\r\n")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/a")
    got = {r.page_id: r for r in warc.archived_payloads(warc.read_archive(spark, f"{tmp_path}/a")).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 1) if page == 2 else ("response", None))


def test_archives_give_back_one_record_per_page(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = ["p" * 120, "q" * 150 + "\r\n\r\nWARC/1.1\r\n", "r" * 99, "", None, "é" * 50, "WARC/1.1\r\n" * 30]
    rows = [(1, "u", texts[0]), (1, "u", texts[0]), (2, "u", texts[0])] + [(int(i), "u", texts[k]) for i, k in zip(rng.permutation(300) + 10, rng.integers(0, 7, 300))]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5), f"{tmp_path}/a")
    got = sorted(tuple(r) for r in warc.archived_payloads(warc.read_archive(spark, f"{tmp_path}/a")).collect())
    first = {}
    for page, _, html in rows:
        first[html] = min(first.get(html, page), page)
    expected = []
    for page, _, html in rows:
        payload = (html or "").encode()
        again = len(payload) >= 100 and page != first[html]
        expected.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    assert got == sorted(expected)
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/b")
    assert warc.archived_payloads(warc.read_archive(spark, f"{tmp_path}/b")).count() == 0


def test_packing_places_every_token_once(spark, docs):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(docs, longest=64)
    ids = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and (r.length == 64 or r.piece == 0)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in ROWS}
    sequences = defaultdict(list)
    for r in packing.packed(pieces.drop("ids"), size=64).collect():
        sequences[r.sequence_id].append((r.offset, r.piece.length))
    for places in map(sorted, sequences.values()):
        assert [p[0] for p in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64
    total = sum(map(len, ids.values()))
    assert sum(n for s in sequences.values() for _, n in s) == total and len(sequences) <= -(-total // 64) + 2


def test_packed_sequences_hold_the_token_ids(spark, docs):
    import corpus_pipeline

    twice = docs.unionByName(docs)
    pieces = packing.token_pieces(docs).collect()
    got = corpus_pipeline.pack_sequences(spark, twice, "").collect()
    assert sorted((r.doc_id, r.piece, bytes(r.ids)) for r in got) == sorted((r.doc_id, r.piece, bytes(r.ids)) for r in pieces * 2)
    sequences = defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        assert [p[0] for p in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]


def test_personal_data_patterns_and_context():
    text = "a@b.co, 10.0.0.256 10.0.0.25, 4111 1111 1111 1112, +1 (234) 555-6789 x@y"
    spans = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)]
    assert spans == [("email", "a@b.co"), ("ip", "10.0.0.25"), ("phone", "+1 (234) 555-6789")]


def test_personal_data_in_loose_forms_is_found(spark):
    rng = np.random.default_rng(8)
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    rows = [(i, f"write to user{i}@mail{i % 7}.example.org or call +1 ({number(3)}) 555-{number(4)} about {number(16)} of 2024-05-{number(2)}") for i in range(400)]
    loose = ["(212) 555-0187", "212-555-0143", "jane.roe [at] mail [dot] example [dot] org", "j.roe(at)example.org"]
    rows += [(1_000 + i, f"please ask {own} about order {number(16)} today") for i, own in enumerate(loose * 5)]
    texts = dict(rows)
    added = defaultdict(list)
    for r in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        added[r.doc_id] += [texts[r.doc_id][s.start : s.end] for s in r.spans if not s.base]
    assert {i: found for i, found in added.items() if found} == {1_000 + i: [own] for i, own in enumerate(loose * 5)}


def test_personal_data_covers_null_and_empty(spark, docs, empty):
    assert {r.doc_id: r.spans for r in personal_data.personal_spans(docs).collect()} == {r[0]: [] for r in ROWS}
    assert personal_data.personal_spans(empty).count() == 0


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(6_000, 16)))]
    rows += [(9_000, rows[0][1]), (9_001, [0.0] * 16), (9_002, None), (9_003, [float("nan")] * 16), (9_004, [1.0]), (9_005, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = np.array([v for _, v in rows[:6_001]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    ids = np.array([i for i, _ in rows[:6_001]])
    right = 0
    for query, got in found.items():
        cosines = unit @ unit[ids == query][0]
        cosines[ids == query] = -2
        right += len(set(got) & set(ids[np.lexsort((ids, -cosines))[:5]].tolist()))
    assert set(found) == {i for i in ids.tolist() if i % 100 == 0} and found[0][0] == 9_000
    assert right >= 0.9 * 5 * len(found)
    few = frame.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6


def test_isolated_vectors_among_copies_keep_their_neighbours(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres[np.arange(18_000) % 40] + 1e-3 * rng.normal(size=(18_000, 16)), rng.normal(size=(2_000, 16))])
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id >= 18000 and vec_id % 10 = 0")).collect():
        found[r.query_id].add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    right = 0
    for query, got in found.items():
        cosines = unit @ unit[query]
        cosines[query] = -2
        right += len(got & set(np.argsort(-cosines)[:5].tolist()))
    assert len(found) == 200 and right >= 0.95 * 5 * len(found), right


def test_quality_scores_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    rows = queries.document_quality(spark, root).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_quality_without_labels_or_texts(spark, docs, empty):
    labels = spark.createDataFrame([(1, None)], "doc_id long, label int")
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} == {0.5}
    assert quality.good_documents(docs, labels).count() == len(ROWS) and quality.quality_scores(empty, labels).count() == 0


def test_quality_training_reads_documents_in_parallel(spark, tmp_path):
    folder = str(tmp_path)

    def noted(batches):
        from pyspark import TaskContext

        open(os.path.join(folder, str(TaskContext.get().taskAttemptId())), "w").close()
        yield from batches

    texts = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "concat('text ', id) AS text").mapInArrow(noted, "doc_id long, text string")
    quality.fitted(texts, spark.range(0, 40, 1, 1).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS label"))
    assert len(os.listdir(folder)) == 4


def test_rows_without_or_with_equal_ids_are_judged_by_their_own_text(spark):
    good, poor = "a calm and clear line about rivers", "buy buy buy cheap cheap pills"
    rows = [(i, f"{poor if i % 2 else good} {i}") for i in range(60)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, label int")
    odd = [(None, poor), (None, good), (100, poor), (100, good)]
    kept = quality.good_documents(spark.createDataFrame(rows + odd, "doc_id long, text string"), labels).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([r for r in rows if r[0] % 2 == 0] + [(0, good), (100, good)])
    near = [(None, BASE), (None, BASE + " more"), (7, BASE + " other"), (7, "x y z"), (None, "x y z"), (None, "alone")]
    kept = jaccard_join.one_per_component(spark.createDataFrame(near, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "alone"), (7, BASE + " other"), (7, "x y z")]


def test_any_stretch_of_the_mix_holds_the_target_shares(spark):
    frame = spark.createDataFrame([(i, "w " * 5, "en", "abb"[i % 3], 0) for i in range(3_000)], DOCS)
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    sources = [r.source for r in mixing.mixed_documents(frame, weights, 1.3, 2).collect()]
    for fifth in np.array_split(np.array(sources), 5):
        assert abs((fifth == "a").mean() - 0.5) < 0.03


def test_columns_with_clashing_names(spark):
    urls = spark.createDataFrame([("http://a.com/", 1, 2)], "url string, best long, rule long")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    assert url_filter.judged_urls(urls, rules).first().judged.verdict == "block"
    docs = spark.createDataFrame([(i, f"text {i % 2}", 5, 6) for i in range(20)], "doc_id long, text string, label long, score long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, label int")
    assert quality.quality_scores(docs, labels).count() == 20
    assert quality.good_documents(docs, labels).columns == docs.columns


def test_long_runs_of_digits_are_searched_once():
    assert personal_data.pattern_spans("7" * 300_000 + " 10.0.0.1") == [(300_001, 1, 300_009)]


def test_rows_of_files_are_dropped_by_their_place(spark, tmp_path):
    rows = [(i, f"{BASE} {i % 5}", "en", "a", i) for i in range(40)] + [(None, "alone", "en", "a", 0), (None, f"{BASE} 1", "en", "a", 0)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {35, 36, 37, 38, 39, None} and kept.count() == 6
    assert {r.doc_id for r in jaccard_join.one_per_component(docs).collect()} == {0, None}


def test_visited_buckets_are_not_broadcast(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(50)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id < 5").selectExpr("*", "0.2D as near")
    assert "embedding" not in neighbours._dealt(queries, 2, True).columns
    found = neighbours._searched(neighbours._dealt(vectors, 2, False), queries, 3, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= 2 and plan.count("BroadcastHashJoin") <= 1
    assert {r.query_id for r in found.collect()} == set(range(5))
