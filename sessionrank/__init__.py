"""Top users per platform by distinct sessions, and the jobs around it, on Spark.

Where to start:

* ``sessionrank.plans.activity.top_users_per_platform`` — the leaderboard over an activity table;
* ``sessionrank.plans.landing`` — landed CSV files: validation, quarantine, conversion, leaderboards;
* ``sessionrank.plans.store`` — queries over the platform-partitioned store;
* ``sessionrank.streaming.feed`` and ``sessionrank.streaming.landing`` — the same work on streams;
* ``sessionrank.operators`` — the building blocks, each a ``DataFrame -> DataFrame`` step;
* ``python -m sessionrank`` — the command line.
"""
