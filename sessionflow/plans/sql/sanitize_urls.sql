-- uses: parsed_urls
SELECT event_id, user_id, url AS clean_url, domain FROM parsed_urls
