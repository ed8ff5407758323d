import threading

from sessionflow.jobs import charts
from sessionflow.sources.results import write_results

SLOWEST_CHARTS = {"next_category", "ram_timeline", "category_ram_box"}


def test_slowest_charts_are_scheduled_first(spark, tmp_path, monkeypatch):
    results_dir, models_dir, chart_dir = (
        str(tmp_path / name) for name in ("results", "models", "charts")
    )
    for directory in (results_dir, models_dir):
        with write_results(spark, directory):
            pass
    started_charts = set()
    slowest_started = threading.Event()

    def wait_for_slowest_to_start(writer, name, build):
        started_charts.add(name)
        if SLOWEST_CHARTS <= started_charts:
            slowest_started.set()
        return name, slowest_started.wait(10), None, None

    monkeypatch.setattr(charts, "_attempt", wait_for_slowest_to_start)
    status = charts.write_chart_tables(spark, results_dir, models_dir, chart_dir)[
        "status"
    ].collect()
    assert [row.written for row in status] == [True] * 17
