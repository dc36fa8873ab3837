SELECT * FROM $dashboard_kpis
