import random

from kestrel.llm import components


def test_paths_stars_and_odd_links(spark, tmp_path):
    rng = random.Random(4)
    names = rng.sample(range(-10_000, 10_000), 900)
    links = list(zip(names[:200], names[1:200])) + [(names[200], n) for n in names[201:400]]
    links += [tuple(rng.sample(names[400:], 2)) for _ in range(220)] + [(n, n) for n in names[:3]]
    links += [(b, a) for a, b in links[::3]] + links[::5]
    root = {n: n for link in links for n in link}
    for _ in links:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"), str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(root.items())


def test_no_links(spark, tmp_path):
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint"), str(tmp_path)).count() == 0


def test_plans_stay_short(spark, tmp_path, monkeypatch, capsys):
    def explained(rows, in_few_files=components.in_few_files):
        rows.explain()
        return in_few_files(rows)

    monkeypatch.setattr(components, "in_few_files", explained)
    components.connected_components(spark.range(30).selectExpr("id AS a", "id + 1 AS b"), str(tmp_path))
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert plans
    assert max(plan.count("Exchange ") for plan in plans) <= 5
