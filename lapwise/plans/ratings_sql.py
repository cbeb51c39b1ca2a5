"""DuckDB reference queries for the :mod:`lapwise.plans.ratings` jobs expressible in SQL."""

TEAMMATE_GROUPS = """
WITH RECURSIVE mates AS (
    SELECT DISTINCT a.driver, b.driver AS mate
    FROM driver_team a JOIN driver_team b USING (season, team)
    WHERE a.driver <> b.driver
), reach AS (
    SELECT driver, driver AS reached FROM driver_team
    UNION
    SELECT reach.driver, mate FROM reach JOIN mates ON mates.driver = reached
)
SELECT driver, min(reached) AS group_driver, count(*) AS group_size,
       (SELECT count(*) FROM mates WHERE mates.driver = reach.driver) AS n_teammates
FROM reach
GROUP BY driver
"""
