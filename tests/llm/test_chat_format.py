from itertools import product

from inboxlens.llm.chat_format import GUESS, INSERT, MERGE, RELABEL, ROLES, START, cheapest, format_chats

LEGAL = {(): {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}}


def cheapest_by_trying_all(given):
    """The least cost over every relabelling, merge and number of empty turns."""
    best = 10**9
    for roles in product(ROLES, repeat=len(given)):
        price = sum(0 if r == g else GUESS if g not in ROLES else RELABEL for r, g in zip(roles, given))
        for merges in product([False, True], repeat=len(given)):
            last, cost = (), price
            for role, merged in zip(roles, merges):
                if merged:
                    cost += MERGE if role == last else 10**9
                    continue
                reached, steps = {last}, 0
                while steps < 4 and not any(role in LEGAL[r] for r in reached):
                    reached, steps = {n for r in reached for n in LEGAL[r]}, steps + 1
                cost += INSERT * steps if steps < 4 else 10**9
                last = role
            best = min(best, cost + INSERT * {"system": 2, "user": 1, "assistant": 0}.get(last, 10**9))
    return best


def test_cost_is_the_least_of_all_repairs():
    kinds = (*ROLES, "tool")
    for length in (1, 2, 3):
        for given in product(kinds, repeat=length):
            assert cheapest([kinds.index(g) for g in given], START, None)[0] == cheapest_by_trying_all(given)


# Made-up chat turns, some out of order or without a role.
TURNS = [
    (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 0, "User ", "a"), (2, 1, "user", "b"), (2, 2, "assistant", "c"),
    (2, 2, "assistant", "c"), (3, 0, "assistant", "x"), (4, None, None, None), (None, 5, "user", "lone <|im_end|>"),
]


def test_rendering(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "2 as cost")
    rows = {r.conv_id: r for r in format_chats(turns).collect()}
    assert rows[1].text == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert rows[2].text == "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert (rows[2].cost, rows[2].merged, rows[3].inserted, rows[4].relabelled) == (MERGE, 1, 1, 1)
    assert "lone <| im_end|>" in rows[None].text


def test_parts_make_up_the_same_chat(spark):
    roles = ["user", "assistant", "system", None]
    turns = spark.createDataFrame([(1, k, roles[k * k % 7 % 4], str(k)) for k in range(60)], "conv_id long, turn long, role string, text string")
    whole, parts = format_chats(turns).first(), sorted(format_chats(turns, 7).collect(), key=lambda r: r.part)
    assert len(parts) == 9 and "".join(r.text for r in parts) == whole.text
    assert sum(r.cost for r in parts) == whole.cost
    assert format_chats(turns.limit(0)).count() == 0
