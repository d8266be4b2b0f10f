"""The SQL-text sales extract: bound parameters, and caller-supplied text."""

from saldo import queries
from saldo.operators import sales
from saldo.plans.sales_extract import sales_from_sql
from saldo.sources.tables import SourceTables
from tests.compare import norm_rows


def test_project_parameter_matches_the_dataframe_version(spark, odd_dir):
    t = SourceTables(spark, odd_dir)
    project = queries.sales_base(spark, odd_dir).where("proyecto IS NOT NULL").first()["proyecto"]
    via_sql = sales_from_sql(spark, odd_dir, project=project)
    via_df = sales.sales_base(t.procesos, t.clientes, t.unidades, t.proyectos, project=project)
    assert via_sql.count() > 0
    assert norm_rows(map(tuple, via_sql.collect())) == norm_rows(map(tuple, via_df.collect()))


def test_other_text_returns_what_it_selects(spark, small_dir):
    df = sales_from_sql(spark, small_dir, "SELECT codigo, nombre FROM proyectos WHERE codigo IS NOT NULL")
    assert df.columns == ["codigo", "nombre"]
    assert df.count() == SourceTables(spark, small_dir).proyectos.where("codigo IS NOT NULL").count()
