"""Languages, quality, personal data, benchmark leaks and chat repair."""

import itertools
import random

import pytest

from paywatch.llm import chat, decontamination, language, personal_data, quality
from tests.llm.rows import docs, prose

ENGLISH = "the house is old and they live there with that small dog which was barking at night".split()
GERMAN = "das haus ist alt und sie wohnen dort mit jenem kleinen hund der nachts gebellt hat".split()


def test_languages_on_texts_not_learned_from(spark):
    pick = random.Random(1)
    text = lambda words: " ".join(pick.choices(words, k=30))
    rows = [(i, text(w), lang) for i in range(60) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    mixed = " ".join(pick.choices(ENGLISH, k=40) + pick.choices(GERMAN, k=15))
    found = language.identify_language(docs(spark, [text(ENGLISH), text(GERMAN).upper(), mixed, "123 !"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "en", "und"]
    assert found[0].score > 0.9 > found[2].score > 0.5


def test_quality_limits_follow_the_group(spark):
    words = [[f"{w}{k}" for k, w in enumerate(prose(i, 80).split())] for i in range(40)]
    plain, table = [" ".join(w) for w in words], [" | ".join(w) for w in words]
    rows = [(i, t, "en", s) for i, (t, s) in enumerate([(t, "prose") for t in [*plain, table[0]]] + [(t, "tables") for t in table] + [("too short", "prose"), ("again and " * 50, "prose")])]
    measured = quality.text_statistics(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    verdicts = quality.judge_quality(measured, min_group=20).orderBy("doc_id").collect()
    assert [r.doc_id for r in verdicts if not r.kept] == [40, 81, 82]
    assert [r.doc_id for r in verdicts if r.base_failed] == [81, 82]


def test_quality_judges_rare_languages(spark):
    plain = [" ".join(f"{w}{k}" for k, w in enumerate(prose(i, 80).split())) for i in range(44)]
    long_words = [t.replace(" ", "longerwords ") for t in plain[40:]]
    # Made-up junk: a symbol after every word.
    junk = plain[0].replace(" ", " # ")
    rows = [(i, t, "en") for i, t in enumerate(plain[:40])] + [(40 + i, t, "xx") for i, t in enumerate([*long_words, junk])] + [(45, junk, "yy")]
    measured = quality.text_statistics(spark.createDataFrame(rows, "doc_id int, text string, lang string").selectExpr("*", "'s' AS source"))
    for min_group in (20, 200):
        verdicts = quality.judge_quality(measured, min_group=min_group)
        assert sorted(r.doc_id for r in verdicts.where("NOT kept").collect()) == [44, 45]
    assert quality.judge_quality(measured.selectExpr("doc_id", "lang", "source", *[f"0L AS {k}" for k in quality.STATISTICS]), min_words=0).where("kept").count() == 46


def test_text_statistics(spark):
    row = quality.text_statistics(docs(spark, ["a b c\na b c\n \n \nz# é"])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (8, 9, 1, 1, 6)


def test_personal_data(spark):
    # Made-up addresses, numbers and keys.
    text = "é me@mail.example.org, 10.0.0.256 or 10.0.0.1; 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (555) 010-9999"
    key = 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    found = personal_data.find_personal_data(docs(spark, [text, key, key, key, "a@b.com_x@y.z 1.2.3.4.5.6.7.8"])).orderBy("doc_id").collect()
    spans = [[(personal_data.KINDS[s.kind], s.value) for s in r.spans] for r in found]
    assert spans[0][:4] == [("email", "me@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert text[found[0].spans[0].start : found[0].spans[0].end] == "me@mail.example.org"
    assert spans[1] == [("secret", key[9:-1])]
    assert spans[4] == [("email", "a@b.com"), ("email", "_x@y.z"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]


def test_labelers_that_agree_are_trusted():
    chance = personal_data.weigh_labelers({(1, 1, 1): 50, (1, 1, -1): 40, (-1, -1, 1): 60, (-1, -1, -1): 50})
    assert chance[1, 1, -1] > 0.9 and chance[-1, -1, 1] < 0.1


def test_benchmark_leaks(spark):
    item = "Tom and Anna drove 120 km in 3 hours before they met Peter near the old bridge, so how fast was the car of Peter"
    changed = item.replace("120", "250").replace("3 hours", "5 hours").replace("Peter", "Maria")
    mixed = changed.replace("Maria near", "Oscar near")
    texts = [f"{prose(1, 30)}. {item.upper()} {prose(2, 30)}", changed, mixed, prose(3, 50), " ".join(item.split()[:7]), item + " " + item]
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, prose(4, 30))], "item_id int, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_leaks(docs(spark, texts), benchmark).collect()}
    assert set(found) == {0, 1, 5}
    assert found[1].reworded and not found[5].reworded and found[5].share > 0.9


def test_benchmark_leaks_of_numbers(spark):
    item = "Add 12 kg 300 g and 5 kg 900 g"
    changed = "Add 7 kg 200 g and 3 kg 100 g"
    texts = [f"{prose(1, 30)}. {item}. {prose(2, 30)}", f"{prose(1, 30)}. {changed}", " ".join(map(str, range(40))), "5 kg 900 g", "Take 12 kg 300 g or 5 kg 100 g"]
    benchmark = spark.createDataFrame([(1, item), (2, "7 12 90 4 33 8 15 61 70 2")], "item_id int, text string")
    found = decontamination.benchmark_leaks(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [(0, 1, False), (1, 1, True)]
    assert [r.share for r in found if r.doc_id == 0] == [1.0]


def test_benchmark_leaks_with_one_value_changed(spark):
    item = "a baker sells 2 loaves of bread every minute while the miller brings 2 sacks of flour to the mill each hour of the day"
    once = item.replace("2 sacks", "3 sacks")
    both = once.replace("2 loaves", "7 loaves")
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    found = decontamination.benchmark_leaks(docs(spark, [item, once, both, prose(1, 60)]), benchmark).collect()
    assert sorted((r.doc_id, r.reworded, r.share) for r in found) == [(0, False, 1.0), (1, True, 1.0), (2, True, 1.0)]


def test_benchmark_leaks_of_long_and_short_items(spark):
    long = prose(7, 500)
    items = [(1, long), (2, "how tall is the old tower"), (3, "Who was Napoleon?")]
    texts = [
        f"{prose(1, 30)} {' '.join(long.split()[100:300])} {prose(2, 30)}", " ".join(long.split()[:30]),
        f"{prose(1, 30)} how tall is the old tower {prose(2, 30)}", "how tall is the old house, is the old tower",
        f"{prose(1, 30)}\nwho was Napoleon\nWho was Caesar?\n{prose(2, 30)}", "Who was Caesar?", "they asked who was Napoleon and left",
    ]
    found = decontamination.benchmark_leaks(docs(spark, texts), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.n_words, r.share, r.reworded) for r in found) == [(0, 1, 200, 0.4, False), (2, 2, 6, 1.0, False), (4, 3, 3, 1.0, False)]


def test_windows_against_the_usual_replacement_are_dropped():
    number, name = (lambda k: 4 * k + decontamination.NUMBER), (lambda k: 4 * k + decontamination.NAME)
    window = lambda at, *pair: {"places": [at], "pairs": [dict(zip("ab", pair), at=at)] if pair else []}
    numbers = [window(k, number(1), number(2)) for k in range(3)] + [window(3, number(1), number(3)), window(4), window(5, number(1), number(1))]
    assert decontamination.agreeing_places(numbers) == [0, 1, 2, 4, 5]
    assert decontamination.agreeing_places([window(0, name(1), name(2)), window(1, name(1), name(3)), window(2)]) == [2]


def cheapest(roles):
    """Least cost by trying every role for every turn."""
    best = None
    for path in itertools.product((1, 2, 3), repeat=len(roles)):
        cost, state = 0, 0
        for role, after in zip(roles, path):
            cost += int(chat.STEP_COST[role, state, after])
            state = after
        cost += int(chat.END_COST[state])
        best = cost if best is None else min(best, cost)
    return best


def test_long_conversation_is_numbered_by_several_tasks(spark):
    # Made-up turns, all of one conversation without an id.
    rows = [(None, t, "user", f"m{t}") for t in range(3000)] + [(1, 0, "user", "m")]
    placed = chat.turns_in_parts(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), 1000)
    found = placed.where("conv_id IS NULL").orderBy("place").collect()
    assert [(r.part, r.text) for r in found] == [(t // 1000, f"m{t}") for t in range(3000)]
    # Each task writes its turns to a file of its own.
    assert len([f for f in placed.inputFiles() if "numbered" in f]) > 4


@pytest.mark.parametrize("part", [2, 100])
def test_chat_repair_costs_least(spark, part):
    pick, names = random.Random(5), ["bogus", "system", "user", "assistant"]
    conversations = [[pick.randrange(4) for _ in range(pick.randrange(1, 7))] for _ in range(40)]
    rows = [(c, t, names[r], f"m{t}") for c, roles in enumerate(conversations) for t, r in enumerate(roles)]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), part)
    whole, cost, relabelled = {}, {}, {}
    for r in out.orderBy("conv_id", "part").collect():
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.text
        cost[r.conv_id] = cost.get(r.conv_id, 0) + chat.MERGE * r.n_merged + chat.INSERT * r.n_inserted
        relabelled[r.conv_id] = relabelled.get(r.conv_id, 0) + r.n_relabelled
    for c, roles in enumerate(conversations):
        turns = [t.split("|>")[0] for t in whole[c].split("<|") if t.split("|>")[0] in names]
        body = turns[1:] if turns[0] == "system" else turns
        assert body == ["user", "assistant"] * (len(body) // 2) and body
        assert whole[c].count("<|end|>") == len(turns)
        assert all(f"m{t}\n" in whole[c] for t in range(len(roles)))
        unknown = roles.count(chat.UNKNOWN)
        assert cost[c] + chat.RELABEL_UNKNOWN * unknown + chat.RELABEL * (relabelled[c] - unknown) == cheapest(roles)
