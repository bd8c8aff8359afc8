-- Duration of each trip in minutes.
SELECT tripduration, tripduration / 60 AS minutes FROM trips
