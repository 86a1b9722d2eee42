import random
import re

from tidemark.llm.sanitisation import find_disclosures, find_entities, sanitise, sanitised_text

# All personal data in this file are invented for the tests.
ODD = ["", "a@b.c@d.e_f@g.hh", "x@y", "@@ a@@b.c", "mail me: Jo.Do+x@ex-ample.co.uk.", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4",
       "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111-", "+33 (0)1 23.45-67 89, +1 23 +123456789012345678",
       "é@x.y ünï@a.b 日a@b.cd", "1" * 3000 + ".2.3.4", "+" * 50 + "12345678901 ", "a." * 2000 + "@b", "0.0.0.0@1.1.1.1"]


def plain_entities(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        if 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def test_entities_match_the_plain_patterns():
    for text in [*ODD, " ".join(ODD)]:
        assert find_entities(text) == plain_entities(text), text[:80]


def test_words_that_disclose_an_entity_are_found(spark):
    rows = [(i, f"the falcon wrote to jo@mail.example today number {i}") for i in range(5)]
    rows += [(10 + i, f"the other {w} wrote today about number {i}") for i, w in enumerate("abcdefghij" * 4)]
    rows += [(90, None), (91, ""), (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = find_disclosures(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(d for d, _ in rows)
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        clues = {text[c.start:c.end] for c in r.clues}
        assert clues == ({"falcon", "to"} if "@" in text else set())
        assert [(b.kind, b.start, b.end) for b in r.base] == [("email", s, e) for s, _, e in plain_entities(text)]
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[1] == "the  wrote  [EMAIL] today number 1" and clean[90] is None and clean[10] == rows[5][1]
    assert find_disclosures(docs.limit(0)).count() == 0


def clue_words(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    return {r.doc_id: [texts[r.doc_id][c.start:c.end] for c in r.clues] for r in find_disclosures(docs).collect()}


def test_telling_words_are_found_anywhere_in_any_text(spark):
    filler = "and so the day went on as every other day had gone before it " * 20
    rows = [(i, f"Élan Falcon {filler} {i} jo@mail.example falcon") for i in range(6)]
    rows += [(10 + i, filler) for i in range(300)] + [(7, f"é {filler} FALCON")]
    got = clue_words(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert got[0] == ["Élan", "Falcon", "falcon"] and got[7] == ["FALCON"] and got[10] == []


def test_copies_of_one_text_are_one_piece_of_evidence(spark):
    rows = [(i, "the falcon wrote to jo@mail.example") for i in range(50)] + [(100 + i, f"nothing {i}") for i in range(300)]
    assert not any(clue_words(spark.createDataFrame(rows, "doc_id bigint, text string")).values())


def test_entities_that_occur_once_are_disclosed_by_what_they_share(spark):
    rows = [(i, f"the oncology ward wrote to p{i}x@clinic.example today") for i in range(8)]
    rows += [(20 + i, f"the shop wrote to q{i}x@shop{i}.example today") for i in range(40)]
    rows += [(100 + i, "the other ward of the shop wrote today to nobody") for i in range(200)]
    got = clue_words(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert all(got[i] == ["oncology"] for i in range(8))
    assert not any(got[i] for i in range(20, 300) if i in got)


def plain_clues(texts):
    """Clue words of each text, from counts over distinct texts (made-up texts with e-mail addresses only)."""
    words = {t: set(re.findall(r"[a-z0-9]+", t)) for t in texts}
    groups = {t: {g for m in re.findall(r"[a-z0-9]+@([a-z]+\.example)", t) for g in ("any", m)} for t in texts}
    telling = set()
    for word in set().union(*words.values()):
        for group in ("any", *{g for found in groups.values() for g in found}):
            hits = sum(word in words[t] and group in groups[t] for t in words)
            n = hits + sum(word in words[t] and group not in groups[t] for t in texts)
            if hits:
                p, z = hits / n, 1.645
                low = (p + z * z / (2 * n) - z * ((p * (1 - p) + z * z / (4 * n)) / n) ** 0.5) / (1 + z * z / n)
                telling |= {word} if low >= 0.5 and low >= 2 * sum(group in groups[t] for t in texts) / len(texts) else set()
    return [[w for w in re.findall(r"[a-z0-9]+", re.sub(r"\S+@\S+", " ", t)) if w in telling] for t in texts]


def test_clues_equal_plain_counts_whatever_else_the_corpus_holds(spark):
    draw = random.Random(3)
    texts = []
    for i in range(160):
        topic = draw.choice(["clinic", "school", "shop", "none"])
        said = draw.sample(["rain", "letter", "garden", "window", "paper", "stone"], 3)
        said += [f"{topic}{draw.randrange(6)}"] + [f"r{draw.randrange(60)}"]
        texts.append(" ".join(said + ([f"u{i}x@{topic}.example"] if topic in ("clinic", "school") and draw.random() < 0.9 else [])))
    texts += texts[:1] * 30 + texts[5:9]
    want = plain_clues(texts)
    assert sum(map(len, want)) > 40
    for others in (0, 5000):
        rows = [*enumerate(texts), *((1000 + i, "plain filler text") for i in range(others))]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        got = {r.doc_id: [texts[r.doc_id][c.start:c.end] for c in r.clues]
               for r in find_disclosures(docs).where("doc_id < 1000 or size(clues) > 0").collect()}
        if others:
            found = {w for words in got.values() for w in words}
            assert len(got) == len(texts) and found >= {w for words in want for w in words} and len(found) < 40
        else:
            assert [got[i] for i in range(len(texts))] == want


def test_overlapping_spans_are_replaced_once():
    text = "call +1 234 567 890 12 or 77"
    assert sanitised_text(text, [(5, 22, "phone"), (8, 22, "card"), (26, 28, "clue")]) == "call [PHONE] or [NUMBER]"


def test_every_row_is_sanitised_by_its_own_text(spark):
    rows = [(None, "to a@b.example"), (1, "write to c@d.example now"), (1, "nothing here"), (None, None), (1, "x e@f.example")]
    got = sanitise(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [
        (0, ""), (0, "to [EMAIL]"), (1, "nothing here"), (1, "write to [EMAIL] now"), (1, "x [EMAIL]")]
