"""A single email holding a third of all rows: results stay exact, work stays map-side."""

from fixtures import orders_frame, signups_frame

from turnout.operators import audience, prepare

HOT = "shared-test@example.org"


def skewed_rows():
    # Made-up sign-ups and orders: every third row belongs to one shared address.
    signups, orders = [], []
    for i in range(1, 3001):
        email = HOT if i % 3 == 0 else f"person{i % 700}@example.org"
        day = 1 + i % 28
        stamp = "soon" if i % 97 == 0 else f"{1 + i % 12}/{day}/2025 10:{i % 60:02d}:00"
        signups.append((i, stamp, email, "Analyst", "Acme", "Analytics", "0-1 year", "Health"))
        orders.append((str(i), f"Meetup {i % 40}", f"2025-{1 + i % 12:02d}-{day:02d} 18:00:00",
                       email if i % 50 else "", str(1 + i % 4)))
    return signups, orders


def test_hot_email_results_are_exact(spark):
    s_rows, o_rows = skewed_rows()
    v = prepare.prepare_volunteers(signups_frame(spark, s_rows).repartition(12))
    e = prepare.prepare_events(orders_frame(spark, o_rows).repartition(12))
    got = {r.volunteer_email: r.row_id for r in v.collect()}

    import datetime as dt
    best = {}
    for r in s_rows:
        email = r[2]
        parsed = None
        if r[1] != "soon":
            date, time = r[1].split(" ")
            m, d, y = (int(x) for x in date.split("/"))
            hh, mm, ss = (int(x) for x in time.split(":"))
            parsed = dt.datetime(y, m, d, hh, mm, ss)
        key = (parsed is None, parsed or dt.datetime.min, r[0])
        if email not in best or key < best[email][0]:
            best[email] = (key, r[0])
    assert got == {k: v[1] for k, v in best.items()}

    people = audience.person_table(v, e)
    hot = people.where(people.email == HOT).collect()[0]
    hot_orders = [o for o in o_rows if o[3] == HOT]
    assert hot.orders == len(hot_orders)
    assert hot.tickets == sum(int(o[4]) for o in hot_orders)
    assert hot.n_events == len({(o[1], o[2][:10]) for o in hot_orders})


def test_hot_email_is_combined_before_the_shuffle(spark):
    s_rows, o_rows = skewed_rows()
    v = prepare.prepare_volunteers(signups_frame(spark, s_rows).repartition(12))
    plan = v._jdf.queryExecution().executedPlan().toString()
    before = plan[plan.find("Exchange hashpartitioning(volunteer_email"):]
    assert "SortAggregate" in before or "HashAggregate" in before
