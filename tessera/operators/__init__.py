"""DataFrame -> DataFrame steps: degrees, saved-run comparison, traffic metrics, dashboards, store constraints, metric messages and graph traversal."""
