"""Line cleaning against a direct Python statement of the rules."""

import re

from parcelflow.operators import cleaning, wishlist

EDGE = "".join(chr(c) for c in range(0x21))
INT_RE = re.compile(r"[+-]?[0-9]+")


def py_int(text):
    if text is None or not INT_RE.fullmatch(text):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


def py_validate(line, kinds):
    parts = line.split(",")
    if len(parts) < len(kinds):
        return None, "too_few_fields"
    vals = []
    for raw, kind in zip(parts, kinds):
        stripped = raw.strip(EDGE)
        vals.append(py_int(stripped) if kind == "int" else stripped)
    ints = [v for v, k in zip(vals, kinds) if k == "int"]
    texts = [v for v, k in zip(vals, kinds) if k == "text"]
    if any(v is None for v in ints):
        return None, "bad_integer"
    if any(t == "" for t in texts):
        return None, "empty_name"
    if any(v <= 0 for v in ints):
        return None, "not_positive"
    return tuple(vals), None


USER_LINES = [
    "id,name,age", "1,An,30", " 2 ,\tBinh\t, 41 ", "3,,20", "4,  ,20", "0,Zero,20", "-1,Neg,20",
    "5,Dec,1.0", "2147483648,Big,20", "2147483647,Max,20", "+6,Plus,007", "7,Extra,22,more,fields",
    "8,Trailing,33,", "", ",,", "9", "10,Ten", '11,"Quoted, Name",40', "12,١٢,20",
    "١,Arabic,20", "13,Ages,٣", "1,An,30", "1,Other,31", "14,Ok,0", "15,Tab\tInside,5",
]
PRODUCT_LINES = ["id,name,quantity", "1,Pen,10", "2,Zero,0", "3,Ink,5,", "3,Ink B,7", "4,,9"]
WISH_LINES = ["user_id,product_id", "1,1", "1,1", "2,3", "2,3,2026-01-01", "9,3", "1,", "x,1",
              "2,4", "0,1", "3"]


def lines(spark, rows):
    # Made-up input lines for the test, including odd ones.
    return spark.createDataFrame([(r,) for r in rows], "value string")


def test_clean_users_matches_rules(spark):
    got = sorted(tuple(r) for r in cleaning.clean_users(lines(spark, USER_LINES)).collect())
    want = sorted(v for v, _ in (py_validate(l, ["int", "text", "int"]) for l in USER_LINES) if v)
    assert got == want
    assert (2, "Binh", 41) in got and (6, "Plus", 7) in got
    assert ("11", '"Quoted') not in [(str(a), b) for a, b, _ in got]


def test_quarantine_reasons_and_counts(spark):
    q = cleaning.quarantine_invalid_lines(lines(spark, USER_LINES), lines(spark, PRODUCT_LINES),
                                          lines(spark, WISH_LINES))
    got = sorted((r.source, r.value, r.reason) for r in q.collect())
    want = []
    for source, rows, kinds in [("users", USER_LINES, ["int", "text", "int"]),
                                ("products", PRODUCT_LINES, ["int", "text", "int"]),
                                ("wishlist", WISH_LINES, ["int", "int"])]:
        want += [(source, l, py_validate(l, kinds)[1]) for l in rows if py_validate(l, kinds)[1]]
    assert got == sorted(want)
    clean_count = cleaning.clean_wishlist(lines(spark, WISH_LINES)).count()
    assert clean_count + sum(1 for s, _, _ in got if s == "wishlist") == len(WISH_LINES)


def brute_popularity(users, products, wishes):
    counts, first = {}, {}
    for (uid, _, _) in users:
        for (wu, wp) in wishes:
            if wu != uid:
                continue
            for (pid, name, qty) in products:
                if pid == wp:
                    counts[pid] = counts.get(pid, 0) + 1
    for (pid, name, qty) in products:
        if pid not in first or (name, qty) < first[pid]:
            first[pid] = (name, qty)
    return sorted((pid, *first[pid], n) for pid, n in counts.items())


def test_product_popularity_equals_brute_force(spark):
    users = cleaning.clean_users(lines(spark, USER_LINES))
    products = cleaning.clean_products(lines(spark, PRODUCT_LINES))
    wishes = cleaning.clean_wishlist(lines(spark, WISH_LINES))
    got = sorted(tuple(r) for r in wishlist.product_popularity(users, products, wishes).collect())
    want = brute_popularity([tuple(r) for r in users.collect()],
                            [tuple(r) for r in products.collect()],
                            [tuple(r) for r in wishes.collect()])
    assert got == want
    # user id 1 is on three valid lines and wished product 1 twice: 3 x 2 matches
    assert (1, "Pen", 10, 6) in got
    joined = wishlist.join_wishlist_products(wishlist.join_users_wishlist(users, wishes), products)
    per_product = {r.product_id: r["count"] for r in joined.groupBy("product_id").count().collect()}
    assert per_product == {pid: n for pid, _, _, n in got}


def test_adding_invalid_line_changes_nothing(spark):
    base = wishlist.product_popularity(
        cleaning.clean_users(lines(spark, USER_LINES)),
        cleaning.clean_products(lines(spark, PRODUCT_LINES)),
        cleaning.clean_wishlist(lines(spark, WISH_LINES)))
    more = wishlist.product_popularity(
        cleaning.clean_users(lines(spark, USER_LINES + ["1,,5"])),
        cleaning.clean_products(lines(spark, PRODUCT_LINES + ["1,Pen,-3"])),
        cleaning.clean_wishlist(lines(spark, WISH_LINES + ["1,99999999999"])))
    assert sorted(base.collect()) == sorted(more.collect())
