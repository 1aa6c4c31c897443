"""The batch pipeline from the raw export to customer-level tables.

There are two separate views of churn. The point-in-time view (`staging`, `target`, `modelling`,
`holdings`) looks forward from a reference date and feeds the models. The extraction-day view
(`clean`, `snapshot`) describes customers as of the export; its label is derived from its own
features (target leakage), so it is used for reporting only.
"""
