-- Duration of each trip in minutes, rounded to two places.
SELECT tripduration, round(tripduration / 60, 2) AS minutes FROM trips
