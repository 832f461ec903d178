"""DataFrame-to-DataFrame operators. They take DataFrames and parameters, call no
action and return a lazy DataFrame, so Catalyst sees one plan end to end."""
