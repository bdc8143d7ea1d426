"""Every pay row finds its agency, employee and title, and a rerun changes nothing."""

from lakeloom.plans.payroll_star import payroll_star_load_query, with_members_from_facts


def test_every_pay_row_resolves_and_reruns_agree(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        first = sorted(map(tuple, payroll_star_load_query(spark, root).collect()))
        tables = {name: spark.table(f"payroll_star.{name}") for name in ("agencies", "employees", "titles", "pay")}
        pay = tables["pay"]
        assert pay.where("agency_id is not null").join(tables["agencies"], "agency_id", "left_anti").isEmpty()
        assert pay.where("employee_id is not null").join(tables["employees"], "employee_id", "left_anti").isEmpty()
        same_title = [pay[c].eqNullSafe(tables["titles"][c]) for c in ("title_code", "title_description")]
        assert pay.join(tables["titles"], same_title, "left_anti").isEmpty()
        for name, key in (("agencies", "agency_id"), ("employees", "employee_id")):
            assert tables[name].groupBy(key).count().where("count > 1").isEmpty()
        rows = {name: sorted(map(str, t.collect())) for name, t in tables.items()}
        assert sorted(map(tuple, payroll_star_load_query(spark, root).collect())) == first
        assert {name: sorted(map(str, spark.table(f"payroll_star.{name}").collect())) for name in tables} == rows


def test_names_of_added_members(spark):
    master = spark.createDataFrame([(1, "One"), (1, "One"), (None, "No id")], "id long, name string")
    facts = spark.createDataFrame([(1, "Uno"), (2, "Zwei"), (2, "Deux"), (None, "Nobody"), (3, None)], "id long, name string")
    got = {tuple(r) for r in with_members_from_facts(master, facts, "id", ["name"]).collect()}
    assert got == {(1, "One", False), (2, "Deux", True), (3, None, True)}
