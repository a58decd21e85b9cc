"""Jobs: each reads the raw tables from a folder, runs one unit of work on Spark and
returns its result as a DataFrame. Jobs that build a table write it to a fresh
lakehouse under the cluster's shared checkpoint folder and return it as read back."""
