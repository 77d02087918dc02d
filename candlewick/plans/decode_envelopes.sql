-- needs: topic_bars
SELECT * FROM topic_bars
