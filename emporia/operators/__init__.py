"""DataFrame-to-DataFrame operators.

clean        silver cleaners and customer first orders
marts        order ledger, session funnel, channel, customer, product and date dimensions
quality      single checks, the declared 42-check suite and its graded report
profiling    raw duplicate profile, orphan keys, order reconciliation, late signups
sales        revenue, cohorts, purchase gaps, RFM scores, category and margin reports
web          session funnels, cart abandonment, product engagement, customer journeys
summaries    roll-ups of the customer, channel and product dimensions
basket       products bought together, exact for baskets of any size
identity     accounts linked through shared emails (connected components)
approx       daily visitors, order-value quantiles, most-viewed products
ranking      exact global ranks without a single-partition sort
incremental  high-water filtering, key upserts and day-partitioned event merges
learning     MLlib models: ratings from text, checkout propensity, recommendations,
             behavioural segments, demand forecast
statements   independent DuckDB statements of what each job returns, for tests
"""
