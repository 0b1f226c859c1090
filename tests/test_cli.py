"""Tests for the command-line interface."""

import pytest

from shoptrail import cli


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_loads_settings_file_and_enables_hive_for_catalog_source(tmp_path, monkeypatch):
    # The password is a dummy test value.
    (tmp_path / "shop.conf").write_text(
        "# The database\nspark.shoptrail.jdbc.user = shop\nspark.shoptrail.jdbc.password a=b\n"
    )

    def exit_with_settings(name, settings):
        raise SystemExit(settings)

    monkeypatch.setattr(cli, "build_session", exit_with_settings)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["task_params", "catalog:shop", "--settings", str(tmp_path / "shop.conf")]
        )
    assert exc_info.value.code == {
        "spark.sql.catalogImplementation": "hive",
        "spark.shoptrail.jdbc.user": "shop",
        "spark.shoptrail.jdbc.password": "a=b",
    }
