-- Legacy documents with 'empty' cells as nulls and repliedAt as a timestamp.
SELECT nullif(_id, 'empty') AS _id, nullif(reviewId, 'empty') AS reviewId,
       nullif(userName, 'empty') AS userName, nullif(userImage, 'empty') AS userImage,
       nullif(content, 'empty') AS content, score, thumbsUpCount,
       nullif(reviewCreatedVersion, 'empty') AS reviewCreatedVersion, "at",
       nullif(replyContent, 'empty') AS replyContent,
       strptime(nullif(repliedAt, 'empty'), '%Y-%m-%d %H:%M:%S') AS repliedAt
FROM review_backfill
