-- uses: download_audits
SELECT * EXCLUDE (feed) FROM download_audits WHERE feed = 'requests'
