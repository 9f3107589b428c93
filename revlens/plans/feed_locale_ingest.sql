-- Review records of one app and locale, under the feed's names.
SELECT reviewId, userName, userImage, content, score, thumbsUpCount, reviewCreatedVersion,
       "at", replyContent, repliedAt, fetched_at
FROM review_feed
WHERE app_id = 'com.example.tontonplus' AND lang = 'id' AND country = 'id'
