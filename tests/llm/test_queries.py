"""The corpus jobs on whole tables, against plain versions of what they promise."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rigsight.llm import queries

WORD = re.compile("[^ \t-\r]+")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(small_tables):
    return {row["doc_id"]: row for row in pq.read_table(os.path.join(small_tables, "documents.parquet")).to_pylist()}


@pytest.fixture(scope="module")
def texts(docs):
    return {doc_id: row["text"] or "" for doc_id, row in docs.items()}


def by_id(rows, docs):
    found = rows.collect()
    assert sorted(row.doc_id for row in found) == sorted(docs)
    return {row.doc_id: row for row in found}


def test_token_digests(spark, small_tables, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for doc_id, row in by_id(queries.token_digests(spark, small_tables), texts).items():
        ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(b"".join(i.to_bytes(4, "little") for i in ids)))
        assert row.decoded_sha256 == sha(tokenizer.decode(ids, skip_special_tokens=False))


def test_credential_report(spark, small_tables, texts):
    assigned = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    seen = Counter()
    for doc_id, row in by_id(queries.credential_report(spark, small_tables), texts).items():
        text = texts[doc_id]
        spans = [(*m.span(), 0, "assign") for m in assigned.finditer(text) if len(m[1]) >= 12]
        spans += [(*m.span(), 1, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(*m.span(), 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = Counter(kind for *_, kind in spans)
        seen += kinds
        listed = [f"{kind}:{start}:{end}" for start, end, _, kind in sorted(spans, key=lambda span: (span[0], span[2]))]
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row.base_sha256 == sha(",".join(listed))
        assert set(listed) <= set(row.spans.split(","))
    assert seen


def test_url_verdicts(spark, small_tables):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {row["page_id"]: row["url"] for row in pq.read_table(os.path.join(small_tables, "pages.parquet")).to_pylist()}
    found = queries.url_verdicts(spark, small_tables).collect()
    assert sorted(row.page_id for row in found) == sorted(urls)
    for row in found:
        host, path = re.match("(?s)([^/?#]*)([^?#]*)", (urls[row.page_id] or "").partition("://")[2]).groups()
        host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
        fits = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == rules[rule] if rule else row.verdict in ("allow", "block")


def test_document_languages(spark, small_tables, docs):
    found = by_id(queries.document_languages(spark, small_tables), docs)
    assert all(row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id, row in found.items())
    judged = [(row.lang_pred, docs[doc_id]["lang"]) for doc_id, row in found.items() if row.held_out and docs[doc_id]["lang"]]
    assert judged and sum(predicted == lang for predicted, lang in judged) >= 0.95 * len(judged)


def test_exact_duplicates(spark, small_tables, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[ \t-\r]", "", text)].append((-len(text), doc_id))
    found = by_id(queries.exact_duplicates(spark, small_tables), texts)
    for content, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            row = found[doc_id]
            assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (keep, len(members), doc_id == keep, sha(content))


def test_mixed_sources(spark, small_tables, docs, texts):
    found = by_id(queries.mixed_sources(spark, small_tables), docs)
    sizes = {doc_id: len(WORD.findall(text)) for doc_id, text in texts.items()}
    sources = defaultdict(list)
    for doc_id, row in docs.items():
        sources[row["source"]].append(doc_id)
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}
    total = {s: sum(sizes[i] for i in ids) for s, ids in sources.items()}
    left, targets, free = sum(total.values()), {}, dict(weights)
    while free:
        share = left / sum(free.values())
        above = [s for s in free if free[s] * share > 3 * total[s]]
        for s in above or list(free):
            targets[s] = 3 * total[s] if above else free[s] * share
            left -= targets[s] if above else 0
            del free[s]
    for source, ids in sources.items():
        for i in ids:
            assert (found[i].size, found[i].source_size) == (sizes[i], total[source]) and 0 <= found[i].taken <= 3 * sizes[i]
            assert found[i].target == pytest.approx(targets[source])
        assert abs(sum(found[i].taken for i in ids) - targets[source]) <= max(sizes[i] for i in ids)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_components(spark, small_tables, texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in texts}
    for left in sorted(texts):
        for right in sorted(texts):
            if left < right and 100 * len(both := sets[left] & sets[right]) >= 75 * len(sets[left] | sets[right]) and both:
                old, new = sorted((component[left], component[right]))[::-1]
                component = {doc_id: new if of == old else of for doc_id, of in component.items()}
    found = by_id(queries.near_duplicate_components(spark, small_tables), texts)
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), component[i]) for i in texts}
    assert len(set(component.values())) < len(component)


def test_unrepeated_texts(spark, small_tables, texts):
    words = {doc_id: WORD.findall(text) for doc_id, text in texts.items()}
    windows = Counter(hash(tuple(of[i : i + 35])) for of in words.values() for i in range(len(of) - 34))
    removed = 0
    for doc_id, row in by_id(queries.unrepeated_texts(spark, small_tables), texts).items():
        of, covered = words[doc_id], set()
        for i in range(len(of) - 34):
            if windows[hash(tuple(of[i : i + 35]))] > 1:
                covered.update(range(i, i + 35))
        removed += len(covered)
        kept = " ".join(word for i, word in enumerate(of) if i not in covered)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(of), len(covered), sha(kept))
    assert removed


def test_document_fingerprints(spark, small_tables, texts):
    found, ids = by_id(queries.document_fingerprints(spark, small_tables), texts), sorted(texts)
    of_text = defaultdict(set)
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        row, text, half = found[doc_id], texts[doc_id], len(texts[doc_id]) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        of_text[text].add(row.fingerprint)
        if len(mine := shingles(text)) > 50:
            other = shingles(edited)
            assert abs(row.near_edited - len(mine & other) / len(mine | other)) < 0.2
    assert all(len(fingerprints) == 1 for fingerprints in of_text.values())
