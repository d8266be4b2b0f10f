"""Named queries: each takes a session and the folder holding the source tables
(``procesos.parquet``, ``pagos_recibidos.parquet``, ...) and returns a lazy
DataFrame built with default parameters.

These are the entry points a scheduler or notebook calls; the operators they
compose live in :mod:`saldo.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.operators import ledger as _ledger
from saldo.operators import payments as _payments
from saldo.operators import quality as _quality
from saldo.operators import receivables as _receivables
from saldo.operators import reports as _reports
from saldo.operators import sales as _sales
from saldo.operators import sketches as _sketches
from saldo.sources.tables import SourceTables


def _tables(spark: SparkSession, tables_dir: str) -> SourceTables:
    return SourceTables(spark, tables_dir)


# -- sales -----------------------------------------------------------------------


def reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sales.reservations(_tables(spark, tables_dir).procesos)


def closed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sales.closed_sales(_tables(spark, tables_dir).procesos)


def sale_addons(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _sales.sale_addons(t.procesos, t.unidades)


def load_sales_base(t: SourceTables, **params) -> DataFrame:
    return _sales.sales_base(t.procesos, t.clientes, t.unidades, t.proyectos, **params)


def sales_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_sales_base(_tables(spark, tables_dir))


def sales_by_deed_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.sort_by_deed_date(sales_base(spark, tables_dir))


# -- payments --------------------------------------------------------------------


def paid_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payments.paid_by_contract(_tables(spark, tables_dir).pagos_recibidos)


def paid_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payments.paid_by_item(_tables(spark, tables_dir).pagos_recibidos)


def payment_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payments.payment_levels(_tables(spark, tables_dir).pagos_recibidos)


def collections_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payments.collections_by_month(_tables(spark, tables_dir).pagos_recibidos)


def payments_by_currency_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payments.payments_by_currency_method(_tables(spark, tables_dir).pagos_recibidos)


def repeated_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payments.repeated_payments(_tables(spark, tables_dir).pagos_recibidos)


def payment_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payments.payment_quarantine(_tables(spark, tables_dir).pagos_recibidos)


# -- ledgers ---------------------------------------------------------------------


def load_contract_ledger(t: SourceTables, **params) -> DataFrame:
    return _ledger.contract_ledger(load_sales_base(t, **params), _payments.paid_by_contract(t.pagos_recibidos))


def load_item_ledger(t: SourceTables, **params) -> DataFrame:
    return _ledger.item_ledger(load_sales_base(t, **params), _payments.paid_by_item(t.pagos_recibidos))


def contract_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_contract_ledger(_tables(spark, tables_dir))


def item_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_item_ledger(_tables(spark, tables_dir))


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.portfolio_kpis(contract_ledger(spark, tables_dir))


def top_debts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.top_debts(contract_ledger(spark, tables_dir))


def collections_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary job: writes its record, table and audit row."""
    from saldo.plans import daily_run

    return daily_run.collections_summary(spark, tables_dir)


def debt_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.debt_by_project(contract_ledger(spark, tables_dir))


def debt_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.debt_by_agent(contract_ledger(spark, tables_dir))


def debt_by_capture_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.debt_by_capture_channel(contract_ledger(spark, tables_dir))


def priority_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.priority_distribution(contract_ledger(spark, tables_dir))


def bundle_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.bundle_mix(contract_ledger(spark, tables_dir))


def top_debts_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.top_debts_per_project(contract_ledger(spark, tables_dir))


def client_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.client_exposure(contract_ledger(spark, tables_dir))


def overpaid_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.overpaid_contracts(contract_ledger(spark, tables_dir))


def deed_month_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.deed_month_cohorts(contract_ledger(spark, tables_dir))


def item_debt_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.item_debt_by_type(item_ledger(spark, tables_dir))


def item_price_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports.item_price_reconciliation(sales_base(spark, tables_dir))


# -- data quality ----------------------------------------------------------------


def unmatched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _quality.unmatched_payments(t.pagos_recibidos, t.procesos, load_sales_base(t))


def item_payment_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _quality.item_payment_mismatches(t.pagos_recibidos, load_sales_base(t))


def duplicate_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality.duplicate_reservations(_tables(spark, tables_dir).procesos)


def sales_dimension_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    wide = _sales.sales_with_dimensions(t.procesos, t.clientes, t.unidades, t.proyectos)
    return _quality.sales_dimension_gaps(wide)


def orphan_instalments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _quality.orphan_instalments(t.cuotas, t.unidades, t.clientes)


# -- receivables -----------------------------------------------------------------


def open_receivables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _receivables.open_receivables(t.cuotas, t.unidades, t.clientes)


def paid_by_client_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _receivables.paid_by_client_unit(_tables(spark, tables_dir).pagos_cliente)


def load_balances(t: SourceTables, as_of=None) -> DataFrame:
    return _receivables.balances_with_arrears(
        _receivables.open_receivables(t.cuotas, t.unidades, t.clientes),
        _receivables.paid_by_client_unit(t.pagos_cliente),
        as_of,
    )


def balances_with_arrears(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_balances(_tables(spark, tables_dir))


def aging_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _receivables.aging_report(balances_with_arrears(spark, tables_dir))


def balances_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _receivables.balances_by_client(balances_with_arrears(spark, tables_dir))


def receivables_by_due_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _receivables.receivables_by_due_month(_tables(spark, tables_dir).cuotas)


def overdue_instalments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _receivables.overdue_instalments(t.cuotas, t.unidades, t.clientes)


# -- sketches --------------------------------------------------------------------


def approx_debt_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sketches.approx_debt_quantiles(contract_ledger(spark, tables_dir))


def approx_distinct_clients_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sketches.approx_distinct_clients_by_project(sales_base(spark, tables_dir))


def approx_heavy_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sketches.heavy_payers(_tables(spark, tables_dir).pagos_recibidos)


# -- pseudonymised receivables ------------------------------------------------------


def pseudonymised_receivables(spark: SparkSession, tables_dir: str, salt: str) -> DataFrame:
    from saldo.operators import privacy

    return privacy.pseudonymised_receivables(_tables(spark, tables_dir).cuotas_planas, salt)


def receivables_kpis(spark: SparkSession, tables_dir: str, salt: str) -> DataFrame:
    from saldo.operators import privacy

    return privacy.receivables_kpis(pseudonymised_receivables(spark, tables_dir, salt))


def approx_unique_clients(spark: SparkSession, tables_dir: str, salt: str) -> DataFrame:
    from saldo.operators import privacy

    return _sketches.approx_unique_clients(privacy.pseudonymised_rows(_tables(spark, tables_dir).cuotas_planas, salt))


def payer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.operators import clusters

    return clusters.payer_clusters(contract_ledger(spark, tables_dir))


# -- jobs that write: each runs in a fresh folder under the session's checkpoint root --


def daily_collections_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import daily_run

    return daily_run.daily_collections_run(spark, tables_dir)


def stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import daily_run

    return daily_run.stage_audit(spark, tables_dir)


def snapshot_contract_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import daily_run

    return daily_run.snapshot_contract_ledger(spark, tables_dir)


def export_ledgers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import daily_run

    return daily_run.export_ledgers_csv(spark, tables_dir)


def sales_extract_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import sales_extract

    return sales_extract.sales_extract_sql(spark, tables_dir)


def day_over_day_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import history

    return history.day_over_day_changes_query(spark, tables_dir)


def ledger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import history

    return history.ledger_history(spark, tables_dir)


def incremental_ledger_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import history

    return history.incremental_ledger_merge(spark, tables_dir)


def payment_quarantine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine job: flagged rows written as a table, counts audited."""
    from saldo.plans.audit import AuditLog
    from saldo.plans.publish import quarantine_payments
    from saldo.workspace import new_work_dir

    work = new_work_dir(spark, "quarantine")
    return quarantine_payments(
        spark, _tables(spark, tables_dir).pagos_recibidos, work + "/cuarentena", AuditLog(spark, work + "/audit")
    )


def publish_pseudonymised_receivables(spark: SparkSession, tables_dir: str, salt: str) -> DataFrame:
    from saldo.plans.publish import publish_pseudonymised_receivables as publish
    from saldo.workspace import new_work_dir

    return publish(spark, _tables(spark, tables_dir).cuotas_planas, new_work_dir(spark, "anon"), salt)


def bi_gold_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.operators import outlook

    t = _tables(spark, tables_dir)
    return outlook.bi_gold_view(load_contract_ledger(t), t.pagos_recibidos, t.cuotas, t.unidades, t.pagos_cliente)


def cashflow_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.operators import outlook

    t = _tables(spark, tables_dir)
    return outlook.cashflow_forecast(t.cuotas, t.pagos_cliente)


def default_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.operators import risk

    t = _tables(spark, tables_dir)
    return risk.default_risk_scores(load_contract_ledger(t), t.pagos_recibidos, t.cuotas, t.unidades, t.pagos_cliente)


def days_to_pay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.operators import paytime

    t = _tables(spark, tables_dir)
    return paytime.days_to_pay(t.pagos_cliente, t.cuotas, t.unidades, t.clientes)


# -- settlement and repair -----------------------------------------------------------


def apply_payments_oldest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import settlement
    from saldo.workspace import new_work_dir

    return settlement.apply_payments_oldest_first(_tables(spark, tables_dir), new_work_dir(spark, "applied"))


def instalment_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import settlement
    from saldo.workspace import new_work_dir

    return settlement.instalment_settlement(_tables(spark, tables_dir), new_work_dir(spark, "settled"))


def repair_payment_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.operators import repair

    t = _tables(spark, tables_dir)
    return repair.repair_payment_codes(t.pagos_recibidos, t.procesos)


# -- history --------------------------------------------------------------------------


def contract_debt_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import timeline
    from saldo.workspace import new_work_dir

    return timeline.store_timeline(_tables(spark, tables_dir), new_work_dir(spark, "debt-timeline"))


# -- instalments and arrears ------------------------------------------------------------


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.plans import settlement
    from saldo.workspace import new_work_dir

    return settlement.account_statements(_tables(spark, tables_dir), new_work_dir(spark, "statements"))


def arrears_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.operators import arrears

    t = _tables(spark, tables_dir)
    return arrears.roll_rates(t.cuotas, t.unidades, t.abonos_cuota)


# -- master data and currency --------------------------------------------------------------


def client_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.operators import masters

    return masters.client_master(_tables(spark, tables_dir).clientes)


def double_sold_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    from saldo.operators import masters

    return masters.double_sold_units(_tables(spark, tables_dir).procesos)
